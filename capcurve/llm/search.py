"""BM25 search that indexes the queries (items) and streams the corpus through that index.

An inverted index over the items' terms is broadcast. A first pass over the documents computes the
document frequency of each indexed term. A second pass scores each document against the index and
pushes its BM25 scores onto one top-k heap per item. Tasks emit only their heaps for merging, so
the corpus is never indexed or shuffled.

Scores are integers, so rankings do not depend on summation order.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from capcurve.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    to_list_array,
    iter_batch_slices,
    split_words,
)
from capcurve.operators.ordered import Ordering, with_running_totals
from capcurve.session import apply_session_defaults

# Target number of postings plus heap slots per block of items. A block overshoots by less than one item.
MAX_BLOCK_ENTRIES = 1_000_000
# Pre-merge the heaps of this many tasks, so that no single task receives all of an item's rows.
MERGE_FAN_IN = 1000
# Documents are scored in chunks that allocate about this many array elements.
_MAX_BUFFER_ELEMENTS = 1 << 20
_HITS_SCHEMA = "item_no long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 12
    b_percent: int = 25


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index in CSR layout: ``terms`` is sorted, and term i has postings ``starts[i]:starts[i + 1]``."""

    item_numbers: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray  # per posting, the index of its item in ``item_numbers``
    repeats: np.ndarray  # per posting, the term frequency in the item

    @classmethod
    def of_postings(cls, postings: pa.Table) -> "ItemIndex":
        postings = postings.sort_by("term")
        item_numbers, item_indices = np.unique(
            postings["item_no"].to_numpy(), return_inverse=True
        )
        terms, starts = np.unique(postings["term"].to_numpy(), return_index=True)
        return cls(
            item_numbers,
            terms,
            np.append(starts, len(item_indices)),
            item_indices,
            postings["repeats"].to_numpy(),
        )

    def count_terms(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return text lengths in terms, then parallel (text index, term index, frequency) arrays for indexed terms."""
        words = split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC_BYTES)
        hashes = words.hashes.view(np.int64)
        term_indices = np.searchsorted(self.terms, hashes).clip(max=len(self.terms) - 1)
        is_indexed = self.terms[term_indices] == hashes
        pair_keys, term_freqs = np.unique(
            words.owners[is_indexed] * len(self.terms) + term_indices[is_indexed],
            return_counts=True,
        )
        return words.counts, *np.divmod(pair_keys, len(self.terms)), term_freqs

    def add_up(
        self,
        n_texts: int,
        text_indices: np.ndarray,
        term_indices: np.ndarray,
        term_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a text-by-item score matrix, summing ``term_scores`` weighted by each item's term frequencies."""
        posting_counts = self.starts[term_indices + 1] - self.starts[term_indices]
        postings = np.arange(posting_counts.sum()) + np.repeat(
            self.starts[term_indices] - (np.cumsum(posting_counts) - posting_counts),
            posting_counts,
        )
        scores = np.zeros(n_texts * len(self.item_numbers), np.int64)
        flat_indices = (
            np.repeat(text_indices * len(self.item_numbers), posting_counts)
            + self.items[postings]
        )
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores, posting_counts) * self.repeats[postings],
        )
        return scores.reshape(n_texts, -1)


@dataclass(frozen=True)
class CorpusStatistics:
    """Number of documents with at least one term, total term occurrences, and IDF weight per indexed term."""

    documents: int
    terms: int
    weights: np.ndarray


class TopKHeaps:
    """One min-heap per item, holding the ``top`` highest-scoring documents seen so far."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.heaps: list[list[tuple]] = [[] for _ in range(n_items)]
        self._least_score = np.ones(n_items, np.int64)

    def offer(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix. A vectorised filter prunes most scores first."""
        thresholds = self._least_score
        if len(scores) > self.top:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.top, axis=0)[-self.top]
            )
        rows, items = np.nonzero(scores >= thresholds)
        for row, item, score in zip(
            rows.tolist(), items.tolist(), scores[rows, items].tolist()
        ):
            heap, doc_id = self.heaps[item], doc_ids[row]
            entry = (score, -math.inf if doc_id is None else -doc_id, doc_id)
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
                self._least_score[item] = heap[0][0]


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return rank_documents(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = 20,
    bm25: Bm25Params = Bm25Params(),
    block_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Rank all ``documents`` (doc_id, text) by BM25 score for each of the ``items`` (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The result
    has item_id, rank (from 1), doc_id and score for an item's ``top`` documents that score above 0.
    Ties are broken by ascending doc_id, nulls last. Each block of items costs two passes over the
    documents; ``block_entries`` affects performance only.

    Texts are never truncated. A null or empty text has no terms: such a document is never returned
    and is excluded from the statistics, and such an item has no hits. Every row of ``documents`` is
    a separate document, including duplicates. Rows that share an item_id, null included, are merged
    into one item with all their terms. An empty input returns no rows. Other columns are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    spark = apply_session_defaults(documents.sparkSession)
    documents = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    numbered_items, postings = _build_blocked_postings(items, top, block_entries)

    block_hits = []
    for (block,) in numbered_items.select("block").distinct().collect():
        block_postings = postings.filter(col("block") == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.of_postings(block_postings))
        statistics = spark.sparkContext.broadcast(
            _compute_corpus_statistics(documents, index)
        )
        partition_hits = _top_k_per_partition(documents, index, statistics, top, bm25)
        grouped_hits = partition_hits.withColumn(
            "tasks", floor(spark_partition_id() / MERGE_FAN_IN)
        )
        block_hits.append(
            _top_k_per_key(grouped_hits, ["item_no", "tasks"], top)
            .drop("tasks", "rank")
            .checkpoint()
        )
        index.destroy()
        statistics.destroy()

    hits = (
        reduce(DataFrame.union, block_hits)
        if block_hits
        else spark.createDataFrame([], _HITS_SCHEMA)
    )
    return (
        _top_k_per_key(hits, ["item_no"], top)
        .join(numbered_items, "item_no")
        .select("item.item_id", "rank", "doc_id", "score")
    )


def _build_blocked_postings(
    items: DataFrame, top: int, block_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Return the item_no and block of each ``item`` that has terms, and the postings (one row per item_no and term)."""

    @arrow_udf("array<long>")
    def extract_term_hashes(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC_BYTES)
        return to_list_array(words.hashes.view(np.int64), words.counts)

    # Wrap the id in a struct to make the join key null-safe.
    terms = items.select(
        struct("item_id").alias("item"),
        extract_term_hashes(col("text").cast("string")).alias("terms"),
    )
    postings = (
        terms.select("item", explode("terms").alias("term"))
        .groupBy("item", "term")
        .agg(count("*").alias("repeats"))
        .checkpoint()
    )
    item_sizes = (
        postings.groupBy("item")
        .agg((count("*") + top).alias("entries"))
        .withColumn("all", lit(0))
    )
    numbered_items = (
        with_running_totals(
            item_sizes.checkpoint(), Ordering(group=("all",), by=("item",)), ["entries"]
        )
        .selectExpr(
            "item",
            "`rows` AS item_no",
            f"(sum_entries - entries) div {block_entries} AS block",
        )
        .checkpoint()
    )
    return numbered_items, postings.join(numbered_items, "item").drop("item")


def _compute_corpus_statistics(
    documents: DataFrame, index: Broadcast
) -> CorpusStatistics:
    """Compute corpus totals and IDF weights. Each task emits a row per indexed term, plus term -1 for the totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs, occurrences = np.zeros((2, len(index.value.terms) + 1), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                doc_lengths, _, term_indices, _ = index.value.count_terms(
                    batch["text"][batch_slice]
                )
                np.add.at(doc_freqs, term_indices + 1, 1)
                doc_freqs[0] += np.count_nonzero(doc_lengths)
                occurrences[0] += doc_lengths.sum()
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "term": nonzero - 1,
                "holders": doc_freqs[nonzero],
                "occurrences": occurrences[nonzero],
            }
        )

    totals = (
        documents.select("text")
        .mapInArrow(count_partition, "term long, holders long, occurrences long")
        .groupBy("term")
        .agg(
            F.sum("holders").alias("holders"), F.sum("occurrences").alias("occurrences")
        )
        .toArrow()
    )
    doc_freqs = np.zeros(len(index.value.terms) + 1, np.int64)
    doc_freqs[totals["term"].to_numpy() + 1] = totals["holders"].to_numpy()
    idf_weights = np.floor(
        1000 * np.log((2 * doc_freqs[0] + 2) / (2 * doc_freqs[1:] + 1))
    ).astype(np.int64)
    return CorpusStatistics(
        int(doc_freqs[0]), int(totals["occurrences"].to_numpy().sum()), idf_weights
    )


def _top_k_per_partition(
    documents: DataFrame,
    index: Broadcast,
    statistics: Broadcast,
    top: int,
    bm25: Bm25Params,
) -> DataFrame:
    """Score the documents and return the ``top`` hits per item within each partition."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_index = index.value
        corpus_stats = statistics.value
        heaps = TopKHeaps(len(item_index.item_numbers), top)
        posting_counts = np.diff(item_index.starts)
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            doc_lengths, text_indices, term_indices, term_freqs = (
                item_index.count_terms(rows["text"])
            )
            # Use Python integers, since this product overflows int64 on a very large corpus.
            relative_lengths = [
                bm25.b_percent
                * n
                * corpus_stats.documents
                // max(corpus_stats.terms, 1)
                for n in doc_lengths.tolist()
            ]
            length_norms = bm25.k1_tenths * (
                100 - bm25.b_percent + np.array(relative_lengths, np.int64)
            )
            term_scores = corpus_stats.weights[term_indices] * (
                1_000_000_000
                * term_freqs
                // (1000 * term_freqs + length_norms[text_indices])
            )

            cumulative_elements = np.cumsum(
                np.bincount(text_indices, posting_counts[term_indices], len(rows))
                + len(item_index.item_numbers)
            )
            chunk_bounds = np.flatnonzero(
                np.diff(
                    cumulative_elements // _MAX_BUFFER_ELEMENTS, prepend=-1, append=-1
                )
            )
            for start, end in pairwise(chunk_bounds.tolist()):
                chunk = slice(*np.searchsorted(text_indices, [start, end]))
                scores = item_index.add_up(
                    end - start,
                    text_indices[chunk] - start,
                    term_indices[chunk],
                    term_scores[chunk],
                )
                heaps.offer(rows["doc_id"][start:end].to_pylist(), scores)

        entries = [entry for heap in heaps.heaps for entry in heap]
        yield pa.record_batch(
            {
                "item_no": np.repeat(
                    item_index.item_numbers, [len(heap) for heap in heaps.heaps]
                ),
                "doc_id": pa.array([doc_id for _, _, doc_id in entries], pa.int64()),
                "score": pa.array([score for score, _, _ in entries], pa.int64()),
            }
        )

    return documents.mapInArrow(search_partition, _HITS_SCHEMA)


def _top_k_per_key(hits: DataFrame, key_columns: list[str], top: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*key_columns).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= top)


BENCHMARK_NEIGHBOURS_SQL = r"""
WITH counts AS (
    SELECT is_item, id, term, count(*) AS repeats
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ) GROUP BY ALL
), lengths AS (
    SELECT id, sum(repeats) AS n FROM counts WHERE NOT is_item GROUP BY id
), dampings AS (
    SELECT id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts WHERE NOT is_item GROUP BY term
), scores AS (
    SELECT i.id AS item_id, d.id AS doc_id,
           sum(i.repeats * weight * (1000000000 * d.repeats // (1000 * d.repeats + 12 * m)))::BIGINT AS score
    FROM counts i JOIN counts d USING (term) JOIN weights USING (term) JOIN dampings ON dampings.id = d.id
    WHERE i.is_item AND NOT d.is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
