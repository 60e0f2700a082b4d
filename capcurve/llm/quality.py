"""Quality filtering: word and repetition counts, and line-level content/boilerplate classification.

A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) scores each line's
surface features and each transition between labels. Viterbi decoding finds the best label sequence
for a text, and the fraction of its characters in content lines determines whether it is kept.

The model is fitted on a bounded sample; inference is a single pass over the corpus with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from capcurve.llm.words import (
    GOLDEN_RATIO,
    WHITESPACE_BYTES,
    Words,
    to_list_array,
    iter_batch_slices,
    split_words,
    utf8_bytes,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Phrases that identify legal and site notices.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|(licen[cs]ed|released) under|©|copyright \d|privacy policy|terms of (use|service)"
    r"|uses cookies|enable javascript"
)
# By default, longer lines are treated as prose that merely mentions a notice phrase.
MAX_NOTICE_WORDS = 30

# Prior weight of each line feature. Features range from 0 to 1, and positive weights favour content.
PRIOR_WEIGHTS = {
    "any_line": 2.0,
    "length": 0.0,
    "plain_length": 4.0,
    "few_words": -0.5,
    "ends_sentence": 1.0,
    "symbols": -6.0,
    "other_marks": -4.0,
    "capitals": -3.0,
    "digits": -4.0,
    "repeated_words": -6.0,
    "repeated_line": -5.0,
    "notice": -8.0,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray  # feature weights for the content label
    transitions: (
        np.ndarray
    )  # indexed by [label, next label]; 0 is boilerplate and 1 is content
    max_notice_words: float = MAX_NOTICE_WORDS


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute word and repetition counts, classify lines, and flag the documents that pass the quality filter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    model = fit_line_model(build_spliced_examples(documents, labels))
    return assess_quality(documents, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "content_share"
    )


def build_spliced_examples(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 1000,
    passage_lines: int = 2,
    max_notice_words: float = MAX_NOTICE_WORDS,
) -> DataFrame:
    """Build training examples with line-level labels (text, is_content) from document-level labels.

    A line is content if ``labels`` (doc_id, quality) marks its document as good and it is neither a
    notice nor a duplicate. Whole documents would teach the model that labels never change, so short
    passages from different documents are spliced into new texts. At most ``documents_per_class``
    documents are sampled per class, by id hash. Rows with nulls are ignored, and an id with several
    labels takes the minimum. A notice is a line of at most ``max_notice_words`` words that matches
    ``NOTICE_PATTERN``; pass ``math.inf`` to disable the length limit.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"])
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("boolean")).alias("good")
    )
    # Downsample first so that each task does not send a full sample to the single task applying the limit.
    class_sizes = dict(doc_labels.groupBy("good").count().collect())
    class_size = when(col("good"), class_sizes.get(True, 1)).otherwise(
        class_sizes.get(False, 1)
    )
    doc_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), class_size) < documents_per_class
    )
    positives = (
        doc_labels.filter(col("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(documents_per_class)
    )
    negatives = (
        doc_labels.filter(~col("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(documents_per_class)
    )

    lines = (
        documents.select("doc_id", "text")
        .join(broadcast(positives.unionByName(negatives)), "doc_id")
        .distinct()
        .select(
            "doc_id", "good", posexplode(split("text", "\n")).alias("number", "line")
        )
        .withColumn(
            "is_repeat",
            col("number") > F.min("number").over(Window.partitionBy("doc_id", "line")),
        )
    )
    is_notice = col("line").rlike(NOTICE_PATTERN) & (
        regexp_count("line", lit(r"\S+")) <= max_notice_words
    )
    passages = lines.select(
        xxhash64("doc_id", floor(col("number") / passage_lines)).alias("passage"),
        "number",
        "line",
        (col("good") & ~is_notice & ~col("is_repeat")).alias("is_content"),
    )
    return (
        passages.groupBy(pmod("passage", lit(2 * documents_per_class)))
        .agg(sort_array(collect_list(struct(*passages.columns))).alias("lines"))
        .select(array_join("lines.line", "\n").alias("text"), "lines.is_content")
    )


def fit_line_model(
    examples: DataFrame,
    max_sequences: int = 4000,
    sequence_length: int = 32,
    n_iterations: int = 150,
    prior_strength: float = 2.0,
    max_notice_words: float = MAX_NOTICE_WORDS,
) -> LineModel:
    """Fit the CRF by maximising the conditional likelihood of ``examples`` (text, is_content), labelled per line.

    Texts are split into sequences of ``sequence_length`` lines, and at most ``max_sequences`` are
    sampled by hash. A Gaussian prior regularises the weights towards ``PRIOR_WEIGHTS``, which are
    used unchanged if there are no examples. Rows with nulls or a mismatched label count are skipped.
    The model stores ``max_notice_words``, which should match the value used to label the examples.
    """

    @arrow_udf("array<array<float>>")
    def extract_line_features(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_batch_slices(texts):
            _, n_lines, _, features = _extract_features(texts[chunk], max_notice_words)
            line_vectors = to_list_array(
                features.ravel(), np.full(len(features), len(PRIOR_WEIGHTS))
            )
            results.append(to_list_array(line_vectors, n_lines))
        return pa.concat_arrays(results)

    sequences = (
        examples.filter(size(split("text", "\n")) == size("is_content"))
        .filter(forall("is_content", lambda label: label.isNotNull()))
        .select("is_content", extract_line_features("text").alias("features"))
        .withColumn(
            "first", explode(sequence(lit(1), size("is_content"), lit(sequence_length)))
        )
        .select(
            *[
                F.slice(name, col("first"), sequence_length).alias(name)
                for name in ("is_content", "features")
            ]
        )
        .orderBy(xxhash64("features", "is_content"))
        .limit(max_sequences)
        .toArrow()
    )
    prior = np.array([*PRIOR_WEIGHTS.values(), 0.5, -0.5, -0.5, 0.5])
    if not sequences.num_rows:
        return LineModel(prior[:-4], prior[-4:].reshape(2, 2), max_notice_words)

    mask = (
        np.arange(sequence_length)
        < pc.list_value_length(sequences["is_content"]).to_numpy()[:, None]
    )
    labels = np.zeros(mask.shape, int)
    features = np.zeros((*mask.shape, len(PRIOR_WEIGHTS)))
    labels[mask] = pc.list_flatten(sequences["is_content"]).to_numpy()
    features[mask] = (
        pc.list_flatten(pc.list_flatten(sequences["features"]))
        .to_numpy()
        .reshape(mask.sum(), -1)
    )
    transition_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]], minlength=4
    )
    observed = np.concatenate(
        [np.einsum("cl,clf->f", labels, features), transition_counts]
    )

    # The objective is concave. Rprop: grow each step size while its gradient keeps its sign, otherwise halve it.
    parameters = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_gradient = np.zeros(len(prior))
    for _ in range(n_iterations):
        expected = _expected_counts(
            LineModel(parameters[:-4], parameters[-4:].reshape(2, 2)), features, mask
        )
        gradient = observed - expected - prior_strength * (parameters - prior)
        step_sizes = np.minimum(
            step_sizes * np.where(gradient * prev_gradient < 0, 0.5, 1.2), 1
        )
        parameters = parameters + step_sizes * np.sign(gradient)
        prev_gradient = gradient
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2), max_notice_words)


def assess_quality(
    documents: DataFrame, model: LineModel, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality columns computed from the full ``text``, overwriting columns with the same names.

    - n_words, word_chars  number of words, split on ASCII whitespace, and their total code points
    - n_symbols            number of characters in ``SYMBOLS``
    - n_dup_lines          number of non-blank lines that duplicate an earlier line
    - n_repeat_words       number of words covered by a trigram that occurs more than once in the text
    - base_failed          too few words, or too many of them repeated
    - is_content           per-line labels; ties are broken in favour of content
    - content_share        fraction of word_chars in content lines; 0 if there are no words
    - kept                 not base_failed, and content_share is at least ``min_content_share``

    Null text is treated as empty: a single blank line, which is not kept. Only ``text`` is read, so
    document ids may be null, duplicate rows get identical results, and empty input produces empty output.
    """

    @arrow_udf(
        ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        + ", is_content array<boolean>, content_share double"
    )
    def assess(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_batch_slices(texts):
            counts, n_lines, line_chars, features = _extract_features(
                texts[chunk], model.max_notice_words
            )
            sequences = np.split(
                (features * model.weights).sum(axis=1), np.cumsum(n_lines)[:-1]
            )
            is_content = np.concatenate(
                [
                    viterbi(scores.tolist(), model.transitions.tolist())
                    for scores in sequences
                ]
            )
            content_chars = np.add.reduceat(
                line_chars * is_content, np.cumsum(n_lines) - n_lines
            )
            predictions = {
                "is_content": to_list_array(is_content, n_lines),
                "content_share": content_chars / np.maximum(counts["word_chars"], 1),
            }
            results.append(pa.record_batch(counts | predictions).to_struct_array())
        return pa.concat_arrays(results)

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        documents.withColumn("n_words", assess("text"))
        .withColumns(
            {
                name: col("n_words")[name]
                for name in (*COUNT_COLUMNS, "is_content", "content_share")
            }
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def viterbi(content_scores: list[float], transitions: list[list[float]]) -> list[bool]:
    """Return the highest-scoring label sequence. The boilerplate emission score is 0 for every line."""
    (stay_out, enter), (leave, stay_in) = transitions
    boilerplate = 0.0
    content = content_scores[0]
    backpointers = []
    for score in content_scores[1:]:
        backpointers.append(
            (
                content + leave >= boilerplate + stay_out,
                content + stay_in >= boilerplate + enter,
            )
        )
        boilerplate, content = (
            max(boilerplate + stay_out, content + leave),
            max(boilerplate + enter, content + stay_in) + score,
        )
    labels = [content >= boilerplate]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def _expected_counts(
    model: LineModel, features: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute the model's expected feature and transition counts using the forward-backward algorithm."""
    emissions = np.stack(
        [np.ones(mask.shape), np.exp(features @ model.weights)], axis=2
    )
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for line in range(1, mask.shape[1]):
        forward[:, line - 1] /= forward[:, line - 1].sum(axis=1, keepdims=True)
        forward[:, line] *= forward[:, line - 1] @ transitions
    for line in range(mask.shape[1] - 1, 0, -1):
        message = (emissions[:, line] * backward[:, line]) @ transitions.T
        backward[:, line - 1] = np.where(
            mask[:, line, None], message / message.sum(axis=1, keepdims=True), 1
        )

    unary = (forward * backward)[mask]
    pair_mask = mask[:, 1:]
    pairwise = (
        forward[:, :-1][pair_mask][:, :, None]
        * transitions
        * (emissions * backward)[:, 1:][pair_mask][:, None, :]
    )
    pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
    return np.concatenate(
        [unary[:, 1] / unary.sum(axis=1) @ features[mask], pairwise.sum(axis=0).ravel()]
    )


def _extract_features(
    texts: pa.Array, max_notice_words: float
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text ``COUNT_COLUMNS`` values and line counts, and per-line word character counts and features."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    n_lines = lines_by_text.value_lengths().to_numpy()
    line_offsets = np.cumsum(n_lines) - n_lines
    text_indices = np.repeat(np.arange(len(texts)), n_lines)

    # Build a histogram of byte classes per line. Class 0 is whitespace and UTF-8 continuation bytes.
    byte_class = np.ones(256, np.int64)
    byte_class[[*WHITESPACE_BYTES, *range(0x80, 0xC0)]] = 0
    other_marks = "".join(mark for mark in string.punctuation if mark not in ".,'")
    for class_id, characters in enumerate(
        (other_marks, SYMBOLS, string.ascii_uppercase, string.digits), 2
    ):
        byte_class[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(lines)
    bin_indices = np.repeat(
        6 * np.arange(len(lines)), np.diff(offsets)
    ) + byte_class.take(data)
    histogram = np.bincount(bin_indices, minlength=6 * len(lines)).reshape(-1, 6)
    line_chars = histogram[:, 1:].sum(axis=1)
    punctuation_ratio, symbol_ratio, uppercase_ratio, digit_ratio = histogram[
        :, 2:
    ].T / np.maximum(line_chars, 1)

    line_words = split_words(lines, WHITESPACE_BYTES)
    line_keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_repeated_line = line_words.counts > 0
    is_repeated_line[np.unique(line_keys, return_index=True)[1]] = False

    # Trigrams span line breaks. Salt their hashes with the text index so they do not match across texts.
    words = Words.of_texts(
        line_words.hashes, np.add.reduceat(line_words.counts, line_offsets)
    )
    starts = np.flatnonzero(words.remaining >= 3)
    trigram_hashes = (words.runs(3) + words.owners.astype(np.uint64) * GOLDEN_RATIO)[
        starts
    ]
    _, trigram_ids, occurrences = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated_word = np.zeros(len(words.hashes), bool)
    is_repeated_word[starts[occurrences[trigram_ids] > 1, None] + np.arange(3)] = True
    repeated_words = np.bincount(
        line_words.owners[is_repeated_word], minlength=len(lines)
    )

    is_short = line_words.counts <= max_notice_words
    features = {
        "any_line": np.ones(len(lines)),
        "length": np.minimum(np.log1p(line_words.counts) / 5, 1),
        "few_words": line_words.counts < 4,
        "ends_sentence": pc.match_substring_regex(
            lines, r"[.!?。][\"”')]?\s*$"
        ).to_numpy(zero_copy_only=False),
        "symbols": np.minimum(10 * symbol_ratio, 1),
        "other_marks": np.minimum(4 * punctuation_ratio, 1),
        "capitals": uppercase_ratio,
        "digits": digit_ratio,
        "repeated_words": repeated_words / np.maximum(line_words.counts, 1),
        "repeated_line": is_repeated_line,
        "notice": pc.match_substring_regex(lines, NOTICE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        & is_short,
    }
    # A long, noise-free line is strong evidence of content and should outweigh adjacent short lines.
    noise_score = sum(
        features[name]
        for name in ("symbols", "other_marks", "capitals", "digits", "repeated_words")
    )
    features["plain_length"] = np.minimum(
        line_words.counts / MIN_WORDS, 1
    ) * np.maximum(1 - noise_score, 0)

    line_stats = (
        line_words.counts,
        line_chars,
        histogram[:, 3],
        is_repeated_line.astype(np.int64),
        repeated_words,
    )
    counts = {
        name: np.add.reduceat(values, line_offsets)
        for name, values in zip(COUNT_COLUMNS, line_stats)
    }
    return (
        counts,
        n_lines,
        line_chars,
        np.column_stack([features[name] for name in PRIOR_WEIGHTS]).astype(np.float32),
    )


WORD_AND_REPEAT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS word
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
