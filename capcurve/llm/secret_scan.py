"""Secret scanning with regexes and two character-level Markov models, using only built-in Spark functions.

Regexes find assignments, access keys and long hexadecimal numbers. Any other long token is scored
by the log-likelihood ratio of two first-order Markov models, one of random strings and one of
ordinary identifiers, and is reported if it is far more likely under the random model.

Training is one small aggregation. Scanning and redacting are column expressions, so they need no
shuffle and no Python on the executors, and also work on streaming DataFrames.
"""

import codecs
import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
TOKEN_CHARACTER_PATTERN = r"[A-Za-z0-9+/_-]"
PATTERN_KINDS = ("assign", "access", "hex")

# State 0 is the start of a token or any character outside the alphabet.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
ALPHABET = "".join(CHARACTER_CLASSES)
N_STATES = len(ALPHABET) + 1

# Common words in source code identifiers, config keys and URLs.
CODE_WORDS = """
abstract access account action adapter add admin api app application archive array async attribute auth
background backup base batch block body buffer build button cache callback change check child class click
client column command component config connection container content context controller count create current
data database default delete description dialog directory display document download element email enable
engine error event exception export factory field file filter find first format from function get global
group handler header height helper home http image import index info input instance interface item java json
key layout length library link list listener load local lookup main manager max message method model module
name network next node number object option output package page parameter parse path policy process product
profile project property provider public query queue read remove report request resource response result
row schema search security server service session set settings size source start static status storage
stream string style support system table task template test text thread timeout type update user util
validate value version view width window with worker write
""".split()


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex match counts and digest, and all its spans including random tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = find_secrets(
        documents, fit_markov_models(generate_labelled_samples(documents))
    )
    findings = findings.withColumn(
        "matched", F.filter("secrets", lambda span: span.kind != "random")
    )
    return findings.select(
        "doc_id",
        *[
            size(F.filter("matched", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(col("matched")), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 1000, samples_per_source: int = 4000
) -> DataFrame:
    """Generate synthetic training samples (value, is_random) for an unlabelled corpus.

    Ordinary identifiers are words joined in common naming conventions. The words come from
    ``CODE_WORDS`` and from at most ``max_documents`` texts, sampled by hash, so the corpus's own
    long words are not misclassified as random. Random strings are digests in common encodings.
    """
    sample_ids = documents.sparkSession.range(
        samples_per_source, numPartitions=1
    ).withColumnRenamed("id", "draw")
    # Downsample first, so that each task does not send a full sample to the task applying the limit.
    is_sampled = pmod("seed", lit(documents.count() or 1)) < max_documents
    corpus = (
        documents.select(xxhash64("text").alias("seed"), "text")
        .filter(is_sampled)
        .distinct()
    )
    corpus = corpus.orderBy("seed").limit(max_documents)
    corpus = corpus.select(
        "seed",
        regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]{1,29}\b"), 0).alias("words"),
    )
    corpus = corpus.withColumn(
        "draw", explode(sequence(lit(0), lit(samples_per_source // max_documents)))
    )
    code_words = sample_ids.withColumns(
        {"seed": lit(0), "words": split(lit(" ".join(CODE_WORDS)), " ")}
    )

    def sample_word(position: Column) -> Column:
        return lower(
            get("words", pmod(F.hash("seed", "draw", position), size("words")))
        )

    phrases = corpus.unionByName(code_words).filter(size("words") > 0)
    phrases = phrases.withColumn(
        "parts", transform(sequence(lit(1), lit(3)), sample_word)
    )
    pascal_case = array_join(transform("parts", lambda part: initcap(part)), "")
    number = pmod(F.hash("seed", "draw"), lit(2100)).cast("string")
    identifiers = F.array(
        pascal_case,
        concat(pascal_case, number),
        array_join("parts", ""),
        array_join("parts", "_"),
        upper(array_join("parts", "_")),
        concat_ws("-", "parts", number, reverse(number)),
        concat_ws("/", lit(""), number, "parts"),
    )

    digest = sha2(col("draw").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    random_keys = F.array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/=", "-_"),
        base62,
        lower(base62),
        upper(base62),
    )
    identifier_samples = phrases.select(
        explode(identifiers).alias("value"), lit(False).alias("is_random")
    )
    return identifier_samples.unionByName(
        sample_ids.select(
            explode(random_keys).alias("value"), lit(True).alias("is_random")
        )
    )


def fit_markov_models(samples: DataFrame, backoff: float = 0.1) -> list[float]:
    """Fit both models to ``samples`` (value, is_random) and return each transition's log-likelihood ratio.

    The transition from state ``a`` to ``b`` is at index ``a * N_STATES + b``. Each model is interpolated
    with a character-class model at weight ``backoff``, so an unseen transition cannot dominate a score.
    Rows with a null are ignored, and without samples every ratio is 0.
    """
    states = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", _markov_states(col("value")).alias("state")
    )
    states = states.withColumn(
        "previous", F.slice(array_prepend("state", 0), 1, size("state"))
    )
    transitions = states.select("is_random", inline(arrays_zip("previous", "state")))
    counts = transitions.groupBy("is_random", "previous", "state").count().collect()

    state_to_class = [None] + [
        characters for characters in CHARACTER_CLASSES for _ in characters
    ]
    class_sizes = Counter(state_to_class)
    transition_counts = Counter()
    state_totals = Counter()
    class_transition_counts = Counter()
    class_totals = Counter()
    for label, previous, state, count in counts:
        transition_counts[label, previous, state] += count
        state_totals[label, previous] += count
        class_transition_counts[
            label, state_to_class[previous], state_to_class[state]
        ] += count
        class_totals[label, state_to_class[previous]] += count

    def transition_probability(label: bool, previous: int, state: int) -> float:
        source = state_to_class[previous]
        target = state_to_class[state]
        class_prob = (class_transition_counts[label, source, target] + 1) / (
            class_totals[label, source] + len(class_sizes)
        )
        class_prob /= class_sizes[target]
        state_prob = (
            transition_counts[label, previous, state] + N_STATES * class_prob
        ) / (state_totals[label, previous] + N_STATES)
        return (1 - backoff) * state_prob + backoff * class_prob

    return [
        round(
            math.log(
                transition_probability(True, previous, state)
                / transition_probability(False, previous, state)
            ),
            3,
        )
        for previous in range(N_STATES)
        for state in range(N_STATES)
    ]


def log_likelihood_ratio(token: Column, log_ratios: list[float]) -> Column:
    """Return a token's log-likelihood ratio, in nats, of the random-string model to the identifier model."""

    def sum_log_ratios(ratio_table: Column) -> Column:
        def add_transition(acc: Column, state: Column) -> Column:
            return struct(
                state.alias("state"),
                (acc.total + ratio_table[acc.state * N_STATES + state]).alias("total"),
            )

        initial = struct(lit(0).alias("state"), lit(0.0).alias("total"))
        return aggregate(
            _markov_states(token), initial, add_transition, lambda acc: acc.total
        )

    return _evaluate_once(
        from_json(lit(json.dumps(log_ratios)), "array<double>"), sum_log_ratios
    )


def find_secrets(
    documents: DataFrame,
    log_ratios: list[float],
    min_log_ratio: float = 8.0,
    min_token_length: int = 16,
) -> DataFrame:
    """Add or replace a ``secrets`` column with the spans (kind, start, end) detected in ``text``.

    - assign  a full match of ``ASSIGNMENT_PATTERN`` whose value has at least 12 characters
    - access  a match of ``ACCESS_KEY_PATTERN``
    - hex     a match of ``HEX_PATTERN``
    - random  any other token that has a letter and a log-likelihood ratio of at least ``min_log_ratio``

    A token is a run of at least ``min_token_length`` characters matching ``TOKEN_CHARACTER_PATTERN``, plus any
    Base64 padding. Generated keys are rarely shorter than the default; at 1, every word is scored.

    Matches of one kind are leftmost and do not overlap. Offsets count code points, and the end is
    exclusive. Spans are sorted by start, with ties in the order above. Texts are never truncated,
    and a null or empty text has no spans. No other column is read, so ids may be null, duplicate
    rows get identical results, and an empty input returns no rows.
    """
    text = coalesce("text", lit(""))

    def is_random(token: Column) -> Column:
        is_candidate = token.rlike("[A-Za-z]") & ~token.rlike(
            f"^(?:{ACCESS_KEY_PATTERN}|{HEX_PATTERN})$"
        )
        return is_candidate & (log_likelihood_ratio(token, log_ratios) >= min_log_ratio)

    spans = concat(
        _find_match_spans(
            text,
            0,
            ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 12,
        ),
        _find_match_spans(text, 1, ACCESS_KEY_PATTERN, lambda match: lit(True)),
        _find_match_spans(text, 2, HEX_PATTERN, lambda match: lit(True)),
        _find_match_spans(
            text,
            3,
            f"{TOKEN_CHARACTER_PATTERN}{{{min_token_length},}}={{0,2}}",
            is_random,
        ),
    )
    kind_names = lit([*PATTERN_KINDS, "random"])

    def with_kind_name(span: Column) -> Column:
        return struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return documents.withColumn("secrets", transform(sort_array(spans), with_kind_name))


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping ``spans`` with a single marker. The spans must be sorted by start."""

    # Slicing UTF-8 scans from the start of the text, so use UTF-32, where every code point is four bytes.
    def build_redacted_text(source: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                source.wide.substr(4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            previous_end = source.covered[index]
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), lit(marker)),
            )

        suffix = slice_text(element_at(source.covered, -1), length(text))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    source = struct(
        encode(text, "UTF-32").alias("wide"),
        _prefix_scan(spans.end, greatest).alias("covered"),
    )
    return when(size(spans) > 0, _evaluate_once(source, build_redacted_text)).otherwise(
        text
    )


def _markov_states(token: Column) -> Column:
    return transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (start, kind, end) for every match that satisfies ``predicate``.

    Spark does not expose match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(kind).alias("kind"),
                end.alias("end"),
            )
            return when(predicate(match), struct(*fields))

        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(_prefix_scan(segment_lengths, operator.add), 2, size(matches))
        return when(
            exists(matches, predicate), array_compact(zip_with(matches, ends, to_span))
        ).otherwise(F.array())

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column], block_size: int = 512
) -> Column:
    """Return the running aggregate of ``values`` under ``combine``, including the initial zero.

    Appending copies the array, so values are processed in blocks; otherwise the cost would be
    quadratic in the number of matches, which can be very large.
    """

    def add_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(element_at(acc, -1), value)))

    def add_block(acc: Column, block: Column) -> Column:
        block_scan = aggregate(block, F.array(element_at(acc, -1)), add_value)
        return concat(acc, F.slice(block_scan, 2, block_size))

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(0), size(array), lit(block_size))
        return transform(starts, lambda start: F.slice(array, start + 1, block_size))

    return aggregate(
        _evaluate_once(values.cast("array<int>"), split_into_blocks),
        F.array(lit(0)),
        add_block,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable and apply ``func``. Inlined in a lambda, it would be recomputed per element."""
    return transform(F.array(value), func)[0]
