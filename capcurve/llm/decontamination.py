"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Two texts
that share a full window select the same k-gram from it, so joining on fingerprint finds every
shared window. Each match is then expanded into the few candidate windows that contain it, which
are verified against the benchmark. Benchmark windows are deduplicated and item ids are joined
last, so an instruction shared by many items is matched only once.

Each fingerprint includes the hashes of its context words, so no text is shuffled. A fixed-size
bitset filters out most corpus fingerprints before the join, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from capcurve.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    Words,
    to_list_array,
    iter_batch_slices,
    split_words,
)
from capcurve.operators.keys import first_per_key
from capcurve.sources.scratch import get_checkpoint_folder

FILTER_BITS = 1 << 27
MAX_BROADCAST_WINDOWS = 500_000
_WINNOWED = "n_words long, prints array<struct<fingerprint: long, position: long, size: long, around: array<long>>>"


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's overlapping words and matching benchmark items, using ten-word windows."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find every ``window``-word sequence from ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    item shorter than a window must match in full. ``gram`` is the fingerprint length in words; it
    affects performance but not the result.

    Returns one row per row of ``documents``, including duplicates and null ids, with columns doc_id,
    n_words, n_hit (words covered by a shared window) and item_ids (sorted strings). Null or empty text
    has no words and matches nothing. Item ids are deduplicated, and a null item id becomes the empty
    string. Texts are never truncated, and duplicate fingerprints do not cause missed matches. An empty
    benchmark matches nothing, and an empty corpus returns no rows. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "a fingerprint needs at least one word and cannot be longer than the window"
        )
    spark = documents.sparkSession
    get_checkpoint_folder(spark)
    reach = window - gram

    # A short item is its own window and fingerprint. Each distinct size needs a separate pass over the words.
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    word_count = regexp_count("text", lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    window_sizes = (
        items_df.filter(word_count > 0)
        .agg(collect_set(least(word_count, lit(window))))
        .first()[0]
    )
    gram_of_size = {
        size: gram if size == window else size for size in window_sizes or [window]
    }

    num_extra_words = when(col("size") == window, reach).otherwise(0)
    item_windows_df = (
        items_df.select(
            "item_id", _winnowed("text", gram_of_size, reach).alias("winnowed")
        )
        .select("item_id", "winnowed.n_words", inline("winnowed.prints"))
        .filter(col("size") == least("n_words", lit(window)))
        .select(
            "item_id", "fingerprint", inline(_candidate_windows(num_extra_words, reach))
        )
        .groupBy("fingerprint", "window")
        .agg(sort_array(collect_set("item_id")).alias("owners"))
        .withColumn("owners_key", unhex(md5(to_json("owners"))))
        .checkpoint()
    )
    item_fingerprints_df = item_windows_df.select("fingerprint").distinct()
    bit_index = pmod("fingerprint", lit(FILTER_BITS))
    nonzero_bytes = (
        item_fingerprints_df.groupBy(shiftright(bit_index, 3).alias("place"))
        .agg(bit_or(F.pow(2, bit_index % 8).cast("int")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 8, np.uint8)
    bitset[nonzero_bytes["place"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    broadcast_bitset = spark.sparkContext.broadcast(bitset)

    # Include the text hash in the key to distinguish rows with duplicate or null ids.
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")
    winnowed_df = documents.select(
        row_key,
        _winnowed("text", gram_of_size, reach, broadcast_bitset).alias("winnowed"),
    )
    winnowed_df = winnowed_df.select("row_key", "winnowed.*").checkpoint()

    window_keys_df = item_windows_df.select("window", "owners_key")
    if item_windows_df.count() <= MAX_BROADCAST_WINDOWS:
        item_fingerprints_df = broadcast(item_fingerprints_df)
        window_keys_df = broadcast(window_keys_df)
    overlaps_df = (
        winnowed_df.select("row_key", inline("prints"))
        .join(item_fingerprints_df, "fingerprint")
        .select("row_key", inline(_candidate_windows(num_extra_words, reach)))
        .join(window_keys_df, "window")
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            collect_set("owners_key").alias("keys"),
        )
        .select("row_key", _count_covered_words(col("spans")).alias("n_hit"), "keys")
    )
    item_ids_df = first_per_key(
        item_windows_df.select("owners_key", "owners"), ["owners_key"], ["owners_key"]
    )
    matches_df = (
        overlaps_df.select("row_key", "n_hit", explode("keys").alias("key"))
        .join(item_ids_df, col("key").eqNullSafe(col("owners_key")))
        .groupBy("row_key", "n_hit")
        .agg(
            sort_array(array_distinct(flatten(collect_list("owners")))).alias(
                "item_ids"
            )
        )
    )
    return winnowed_df.join(matches_df, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def _candidate_windows(num_extra_words: Column, reach: int) -> Column:
    """Return the hash and span of every in-bounds window that extends a fingerprint by ``num_extra_words``."""

    def build_candidate(num_left: Column) -> Column:
        # ``around`` holds the left context, nearest word first, followed by the right context.
        context = concat(
            F.slice("around", 1, num_left),
            F.slice("around", reach + 1, num_extra_words - num_left),
        )
        window_hash = when(
            ~exists(context, isnull), xxhash64("fingerprint", "size", num_left, context)
        )
        start = col("position") - num_left
        span = struct(start.alias("start"), (start + col("size")).alias("stop"))
        return struct(window_hash.alias("window"), span.alias("span"))

    return F.filter(
        transform(sequence(lit(0), num_extra_words), build_candidate),
        lambda x: x.window.isNotNull(),
    )


def _count_covered_words(spans: Column) -> Column:
    """Return the length of the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc[1], span.stop)
        return array(acc[0] + stop - greatest(acc[1], span.start), stop)

    return aggregate(spans, lit([0, 0]).cast("array<long>"), merge_span)[0]


def _winnowed(
    text: str, gram_of_size: dict[int, int], reach: int, wanted: Broadcast | None = None
) -> Column:
    """Compute a text's word count and fingerprints per window size, with ``reach`` context words on each side.

    If a broadcast bitset is passed as ``wanted``, only fingerprints whose bit is set are returned.
    """

    def winnow_slice(texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC_BYTES)
        selected = []
        for size, gram in gram_of_size.items():
            starts, hashes = winnow(words, gram, size)
            if wanted is not None:
                bit_indices = (hashes % FILTER_BITS).astype(np.int64)
                is_set = wanted.value[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
                starts, hashes = starts[is_set], hashes[is_set]
            selected.append(
                np.stack(
                    [
                        starts,
                        hashes.view(np.int64),
                        *np.full((len(starts), 2), (size, gram)).T,
                    ]
                )
            )
        selected = np.concatenate(selected, axis=1)
        starts, hashes, sizes, gram_sizes = selected[
            :, np.argsort(selected[0], kind="stable")
        ]

        distances = np.tile(np.arange(reach), (len(starts), 1))
        offsets = np.hstack([-1 - distances, gram_sizes[:, None] + distances])
        out_of_bounds = (offsets < -words.positions[starts, None]) | (
            offsets >= words.remaining[starts, None]
        )
        neighbours = words.hashes.view(np.int64)[
            starts[:, None] + offsets * ~out_of_bounds
        ]
        context = to_list_array(
            pa.array(neighbours.ravel(), mask=out_of_bounds.ravel()),
            np.full(len(starts), 2 * reach),
        )
        fingerprints = pa.StructArray.from_arrays(
            [hashes, words.positions[starts], sizes, context],
            ["fingerprint", "position", "size", "around"],
        )
        fingerprints_per_text = to_list_array(
            fingerprints, np.bincount(words.owners[starts], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [words.counts, fingerprints_per_text], ["n_words", "prints"]
        )

    @arrow_udf(_WINNOWED)
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    winnow_slice(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )

    return compute_fingerprints(text)


def winnow(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each window's minimum-hash k-gram, taking the rightmost on ties."""
    hashes = words.runs(gram)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int64)
    for offset in range(1, window - gram + 1):
        min_offsets[:-offset] = np.where(
            hashes[offset:] <= min_hashes[:-offset], offset, min_offsets[:-offset]
        )
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
    window_starts = np.flatnonzero(words.remaining >= window)
    gram_starts = window_starts + min_offsets[window_starts]
    gram_starts = gram_starts[np.diff(gram_starts, prepend=-1) != 0]
    return gram_starts, hashes[gram_starts]


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM texts WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT d.id, coalesce(i.id::VARCHAR, '') AS item, unnest(range(start, start + d.size)) AS word
          FROM document_windows d JOIN item_windows i USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
