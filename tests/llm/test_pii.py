"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from capcurve.llm import pii
from capcurve.llm.pii import (
    PII_KINDS,
    find_pii,
    build_homoglyph_table,
    personal_data,
    find_pii_spans,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, TEXTS_SCHEMA, write_tables
from tests.support import make_df, read_raw_rows

HOMOGLYPHS = build_homoglyph_table()


def find_pii_with_reference_regexes(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


PII_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "1",
    "0",
    "256",
    "1.2.",
    "+",
    " ",
    "-",
    "(",
    "4111111111111111",
    "😀",
]
OBFUSCATIONS = [
    " at ",
    "[at]",
    " dot ",
    "one",
    "１",
    "\u200b",
    "İ",
    "%40",
    "&#01;",
    "  ",
    "double ",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS), max_size=20).map("".join)
)
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_pii_spans(text, HOMOGLYPHS)
    assert [
        span[:3] for span in spans if not span[3]
    ] == find_pii_with_reference_regexes(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS), max_size=20).map("".join)
)
def test_source_offsets_match_per_character_mapping(text):
    normalized, edit_history = pii._deobfuscate(text, HOMOGLYPHS)
    source_ranges = [
        (0, 0),
        *((position, position + 1) for position in range(len(text))),
    ]
    for edits in edit_history[1:]:
        for start, end, source_start, source_end in reversed(edits):
            source_ranges[source_start:source_end] = [
                (source_ranges[source_start][0], source_ranges[source_end - 1][1])
            ] * (end - start)
    assert len(source_ranges) == len(normalized)
    for position, source_range in enumerate(source_ranges):
        start, end = position, position + 1
        for edits in reversed(edit_history):
            start = pii._map_to_source_range(start, edits)[0]
            end = pii._map_to_source_range(end - 1, edits)[1]
        assert (start, end) == source_range


@pytest.mark.parametrize("unit", ["a ", "-at-x", "1a", "1 at a."])
def test_long_near_matches_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    assert find_pii_spans(unit * 100_000, HOMOGLYPHS) == []
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail(.)example(DOT)org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "jo.34 at mail7.example.com"),
        ("email", "jo @ example.com"),
        ("email", "jо＠ехаmple．com"),
        ("email", "jo\u200b@exa\u00admple.com"),
        ("email", "Jo.Doe at example.com"),
        ("email", "jo  AT  example   DOT  com"),
        ("email", "jo @ example . com"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("email", "&#106;o&#64;example&#x2E;co&#109;"),
        ("email", "jo%40example.com"),
        ("email", "jo punkt doe at beispiel punkt example"),
        ("email", "jo point doe arobase exemple point example"),
        ("email", "jo arroba ejemplo punto example"),
        ("email", "\N{LATIN SMALL LIGATURE FI}ona [at] example.com"),
        ("email", f"{'j o ' * 200}@ {'e x ' * 200}. c o m"),
        ("email", f"jo.{'doe' * 50} at {'sub.' * 20}{'example' * 20}.com"),
        ("email", f"jo at {'example' * 90} dot com"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "four one one one 1111 one-one-one-one １１１１"),
        ("phone", "plus one five five five zero one zero nine nine nine nine"),
        ("phone", "Plus one, triple five, zero one zero, double nine double nine"),
        ("phone", "+49 drei null fünf fünf fünf null eins"),
        ("phone", "＋١ ٥٥٥–٠١٠–٩٩٩٩"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, disguise):
    prefix = "😀 İ  Two\u200b words [at] first; then: "
    spans = find_pii_spans(f"{prefix}{disguise}, and so on.", HOMOGLYPHS)
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]
    assert find_pii_spans(disguise, HOMOGLYPHS) == [(kind, 0, len(disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet at noon. One or two came.",
        "Visit us at example.com today",
        "Look at the dot com boom",
        "v1.2.3 of 2024",
        "It stops at some point in time",
        "We moved. At example.com you find more",
        "4111   1111   1111   1111",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text, HOMOGLYPHS) == []


def test_counts_and_digests_match_reference_on_sample_data(spark, medium):
    rows_by_doc = {row.doc_id: row for row in personal_data(spark, medium).collect()}
    for document in read_raw_rows(medium, "documents"):
        spans, row = find_pii_with_reference_regexes(
            document["text"] or ""
        ), rows_by_doc.pop(document["doc_id"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_doc


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    repetitive_texts = [
        "1" * 200_000,
        "1." * 50_000,
        "9" * 5000 + ".1.1.1",
        "@" * 100_000,
        "one " * 50_000,
        "a at " * 20_000,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + repetitive_texts),
        (None, "a@b.c"),
        (99, "a@b.c"),
        (99, "a@b.c"),
        (100, f"{LONG_TEXT} a@b.c"),
    ]
    actual = find_pii(
        make_df(spark, rows, TEXTS_SCHEMA).withColumn("pii", lit("clash"))
    ).collect()
    assert [len(row.pii) for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [
        0,
        12_500,
        0,
        0,
        0,
        0,
    ] + [1] * 4
    assert tuple(actual[-1].pii[0]) == (
        "email",
        len(LONG_TEXT) + 1,
        len(LONG_TEXT) + 6,
        False,
    )
    assert personal_data(spark, write_tables(tmp_path)).collect() == []
