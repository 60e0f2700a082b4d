"""Detection of plain and obfuscated PII, with offsets into the original text.

A cascade of transducers reverses one obfuscation each: homoglyphs, invisible characters, ligatures,
escapes, spaced-out letters, spelled-out digits, and spelled-out "at" and "dot". Each records its
edits. The detectors run on both the source and the normalised text, and spans found in the latter
are mapped back to source offsets through the edits.

Detection takes a single pass over the corpus with no shuffle, and is linear in text length.
"""

import re
import string
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html import unescape
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

PII_KINDS = ("email", "ip", "card", "phone")

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。｡",
    "aeopcyxijsdhlABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX------..",
)
# Soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAME_PATTERN = "(?:" + "|".join([*_DIGITS_BY_NAME, "double", "triple"]) + r")\b"
_DOT_WORD_PATTERN = "dot|punkt|punto"
_COMMON_TLD_PATTERN = r"(?:com|org|net|edu|gov)\b"
_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u017e]")

# The transducers expect lowercase text with a leading space. Most patterns start with a separator
# rather than a word boundary, which lets the regex engine skip ahead and is several times faster.
_INVISIBLE_OR_LIGATURE = re.compile(
    f"[{INVISIBLE_CHARACTERS}\N{LATIN SMALL LIGATURE FF}-\N{LATIN SMALL LIGATURE ST}]"
)
_ESCAPED = re.compile(r"&(?:#[0-9]{2,3}|#x[0-9a-f]{2}|commat|period);|%40|%2e")
# Preserve repeated spaces before digits so that table columns do not merge into one number.
_REPEATED_SPACES = re.compile(r"  (?<!   ) *+(?![0-9])")
# Anchored to the start of a run of single letters, so a long run is scanned only once.
_SPACED_EMAIL = re.compile(
    r" (?<! [a-z0-9._+-] )((?:[a-z0-9._+-] ){2,}+@(?: [a-z0-9.-](?![a-z0-9])){4,})"
)
_SPELLED_NUMBER = re.compile(
    rf"\W({_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN}|, {_DIGIT_NAME_PATTERN}[ -]{_DIGIT_NAME_PATTERN})*+)"
)
_SPELLED_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")
_BRACKETED_SEPARATOR = re.compile(
    rf"(?: [\[({{<]|[\[({{<]) ?(?:at|@|{_DOT_WORD_PATTERN}|point|\.) ?[\])}}>] ?"
)
_SPELLED_DOT = re.compile(
    rf"[ _-](?:(?:{_DOT_WORD_PATTERN}|point)[ _-](?=[a-z0-9])|\. (?={_COMMON_TLD_PATTERN}))"
)
# A bare "at" is a common word, so it matches only before a domain with a spelled-out dot, or between
# a plausible local part and a domain with a common TLD. Other names for "@" always match.
_SPELLED_AT = re.compile(
    rf"[ _-](?:at[ _-](?!(?:an?|the|this|that) )(?=(?:(?!-at-)[a-z0-9.-])+[ _-](?:{_DOT_WORD_PATTERN})[ _-][a-z]{{2}})"
    r"|@ |arobase |arroba |klammeraffe )"
)
_AT_AFTER_LOCAL_PART = re.compile(
    rf"[0-9._][a-z]*+(?<![._])( at )(?=(?:[a-z0-9-]++\.)+{_COMMON_TLD_PATTERN}(?!@))"
)

# Non-backtracking equivalents of the patterns documented in ``find_pii``.
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]
Edit = tuple[int, int, int, int]  # (output start, output end, input start, input end)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plain PII spans, plus all spans including obfuscated ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    annotated = find_pii(documents).withColumn(
        "plain", F.filter("pii", lambda span: ~span.disguised)
    )
    return annotated.select(
        "doc_id",
        *[
            size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def find_pii(documents: DataFrame) -> DataFrame:
    r"""Add or overwrite a ``pii`` column with the spans (kind, start, end, disguised) detected in ``text``.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation:

    - email  ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
    - ip     ``[0-9]+(\.[0-9]+){3}``, with no octet above 255
    - card   ``[0-9]([ -]?[0-9])+``, with 13 to 19 digits that pass the Luhn check
    - phone  ``\+[0-9][ ().0-9-]+[0-9]``, with 9 to 15 digits

    Offsets are in code points of the original text, and the end is exclusive. Spans are sorted by
    kind, start and end. An obfuscated span is included unless a plain span of the same kind already
    covers it. Text is never truncated, and null or empty text has no spans. Only ``text`` is read,
    so document ids may be null, duplicate rows get identical results, and empty input produces
    empty output.
    """
    homoglyphs = build_homoglyph_table()
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py() or "", homoglyphs) for text in texts],
            pa.list_(span_type),
        )

    return documents.withColumn("pii", detect_pii("text"))


def build_homoglyph_table() -> dict[int, int]:
    """Map homoglyphs, non-ASCII digits, and full-width, circled or styled forms to single ASCII characters."""
    table = {}
    for code_point in range(0x80, min(sys.maxunicode, 0x20000)):
        character = chr(code_point)
        normalised = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if (
            len(normalised) == 1
            and normalised.isascii()
            and _NON_LATIN.match(character)
        ):
            table[code_point] = ord(normalised)
    return table | HOMOGLYPHS


def find_pii_spans(
    text: str, homoglyphs: dict[int, int]
) -> list[tuple[str, int, int, bool]]:
    """Return the plain and obfuscated PII spans in a single text."""
    plain_spans = sorted(_detect_plain_spans(text))
    spans = [(*span, False) for span in plain_spans]
    normalised, edit_history = _deobfuscate(text, homoglyphs)
    if normalised[1:] != text.lower():
        for kind, start, end in _detect_plain_spans(normalised):
            for edits in reversed(edit_history):
                start = _map_to_source_range(start, edits)[0]
                end = _map_to_source_range(end - 1, edits)[1]
            prev_idx = bisect_right(plain_spans, (kind, start, len(text))) - 1
            if (
                prev_idx < 0
                or plain_spans[prev_idx][0] != kind
                or plain_spans[prev_idx][2] < end
            ):
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _detect_plain_spans(text: str) -> Iterator[Span]:
    scan_offset = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_offset + len(
            text[scan_offset : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_offset = domain.start() + 1
        if start < domain.start():
            scan_offset = domain.end()
            yield "email", start, domain.end()
    if not any(digit in text for digit in string.digits):
        return
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 13 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def _deobfuscate(text: str, homoglyphs: dict[int, int]) -> tuple[str, list[list[Edit]]]:
    """Return the lowercased, deobfuscated text and the edits from each transducer that changed it."""
    if _NON_LATIN.search(text):
        text = text.translate(
            homoglyphs
        )  # single-character replacements preserve offsets
    # Dotted capital I is the only character that expands when lowercased. The leading space is the first edit.
    text = " " + text.replace("İ", "i").lower()
    edit_history = [[(0, 1, 0, 0)]]
    for pattern, rewrite in (
        (
            _INVISIBLE_OR_LIGATURE,
            lambda matched: (
                ""
                if matched in INVISIBLE_CHARACTERS
                else unicodedata.normalize("NFKC", matched)
            ),
        ),
        (_ESCAPED, lambda matched: unescape(unquote(matched)).lower()),
        (_REPEATED_SPACES, lambda matched: " "),
        (_SPACED_EMAIL, lambda matched: matched.replace(" ", "")),
        (_SPELLED_NUMBER, _names_to_digits),
        (_SPELLED_PLUS, lambda matched: "+"),
        (
            _BRACKETED_SEPARATOR,
            lambda matched: "@" if "at" in matched or "@" in matched else " dot ",
        ),
        (_SPELLED_AT, lambda matched: "@"),
        (_AT_AFTER_LOCAL_PART, lambda matched: "@"),
        (_SPELLED_DOT, lambda matched: "."),
    ):
        text, edits = _rewrite_with_edits(text, pattern, rewrite)
        if edits:
            edit_history.append(edits)
    return text, edit_history


def _names_to_digits(names: str) -> str:
    digits = "".join(
        _DIGITS_BY_NAME.get(name, name) for name in re.findall(r"\w+", names)
    )
    return re.sub("triple([0-9])", r"\1\1\1", re.sub("double([0-9])", r"\1\1", digits))


def _rewrite_with_edits(
    text: str, pattern: re.Pattern, rewrite: Callable[[str], str]
) -> tuple[str, list[Edit]]:
    """Rewrite each match, or its capture group if it has one, recording the output and input ranges."""
    parts, edits, input_pos, output_pos = [], [], 0, 0
    for match in pattern.finditer(text):
        start, end = match.span(pattern.groups)
        replacement = rewrite(text[start:end])
        parts += text[input_pos:start], replacement
        output_pos += start - input_pos
        edits.append((output_pos, output_pos + len(replacement), start, end))
        input_pos = end
        output_pos = output_pos + len(replacement)
    return "".join([*parts, text[input_pos:]]), edits


def _map_to_source_range(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output to the input range that produced it."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit[0])
    if n_preceding:
        _, end, source_start, source_end = edits[n_preceding - 1]
        if position < end:
            return source_start, source_end
        position += source_end - end
    return position, position + 1
