"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first:
the longest is matched with the longest piece that still fits, which maximizes the number of pairs.
The smaller pieces are then placed by best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so the packing is planned from a histogram of lengths,
one run of identically packed sequences at a time. The plan's size depends only on the capacity. Pieces
are joined to the plan by global rank, so packing is corpus-wide and independent of partitioning.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
    when,
)

from capcurve.llm.ranks import with_global_rank
from capcurve.llm.tokens import TextEncoder
from capcurve.llm.words import iter_batch_slices
from capcurve.session import apply_session_defaults

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Placement(NamedTuple):
    """A run of consecutive ``sequences``, with ``each`` pieces of one ``length`` per sequence, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each piece's position and checksum."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return assign_pieces_to_sequences(
        tokenize_and_split(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Pack ``documents`` into training sequences; see ``tokenize_and_split`` and ``assign_pieces_to_sequences``.

    Each row has sequence_id, n_tokens, the unpadded ``ids`` and the ordered ``pieces`` (offset, length,
    doc_id, piece), which define the attention mask boundaries.
    """
    assigned = assign_pieces_to_sequences(
        tokenize_and_split(documents, tokenizer_path, capacity, end_id), capacity
    )
    return assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result if it exceeds ``capacity``.

    The tokenizer defaults to ``TOKENIZER_FILE`` in ``TOKENIZER_DIR``. Each piece has its doc_id, its
    index ``piece``, the ``start`` and ``length`` of its tokens in the document, and their ``ids`` as
    bytes of ``TOKEN_ID_DTYPE``. Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces one piece containing only ``end_id``. Rows are split independently,
    including duplicates and rows with a null id. Empty input produces empty output, and other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer_json = apply_session_defaults(
        documents.sparkSession
    ).sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json.value)
            for batch_slice in iter_batch_slices(batch["text"], max_bytes=1 << 22):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
                )
                end_offsets = (
                    token_counts[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(end_offsets, capacity)
                byte_offsets = (
                    np.concatenate([[0], np.cumsum(lengths)]) * TOKEN_ID_DTYPE.itemsize
                )
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": end_offsets - lengths,
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(lengths), buffers
                        ).cast(pa.binary()),
                    }
                )

    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row of ``pieces`` (doc_id, piece, length) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    placed in order of doc_id (nulls first), then piece index. Duplicate rows each get their own position,
    and empty input produces empty output. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises ValueError if a length is null, below 1 or above ``capacity``.
    """
    spark = apply_session_defaults(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    ranked = with_global_rank(rows, ["row.length", "row.doc_id", "row.piece"], "rank")
    length = col("row.length")
    counts = dict(
        ranked.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Sorted by length, the placements cover consecutive rank ranges.
    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    columns = dict(zip(Placement._fields, plan.T))
    piece_counts = columns["sequences"] * columns["each"]
    columns |= {
        "first_rank": np.cumsum(piece_counts) - piece_counts,
        "last_rank": np.cumsum(piece_counts) - 1,
    }

    # With as many rank buckets as placements, the range join checks two placements per piece on average.
    bucket_width = sum(counts.values()) // max(len(plan), 1) + 1
    buckets = sequence(
        expr(f"first_rank div {bucket_width}"), expr(f"last_rank div {bucket_width}")
    )
    placements = spark.createDataFrame(pa.table(columns)).withColumn(
        "bucket", explode(buckets)
    )
    in_bucket = expr(f"rank div {bucket_width}") == col("bucket")
    in_range = col("rank").between(col("first_rank"), col("last_rank"))
    return ranked.join(broadcast(placements), in_bucket & in_range).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "`offset` + (rank - first_rank) % each * length AS `offset`",
    )


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Compute the placements for ``counts[length]`` pieces of each length.

    Each placement either exhausts a length or halves the free space in its sequences, so there are
    at most ``O(capacity * log(capacity))`` placements, regardless of the counts.
    """
    plan, n_opened = [], 0
    # Runs of consecutive sequences with equal free space, as (free space, first sequence, count), sorted ascending.
    runs = []
    for lengths, n_sequences in _pair_large_pieces(counts, capacity):
        plan += [
            Placement(length, n_opened, n_sequences, 1, offset)
            for length, offset in zip(lengths, (0, lengths[0]))
        ]
        runs.append((capacity - sum(lengths), n_opened, n_sequences))
        n_opened += n_sequences
    runs = [*sorted(runs), (capacity, n_opened, sum(counts.values()))]

    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        remaining = counts[length]
        while remaining:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            # The best-fit sequence remains the best fit until no more pieces fit, so fill it in one step.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    first_sequence,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan


def _pair_large_pieces(
    counts: dict[int, int], capacity: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Pair lengths above a third of the capacity, yielding each pair or unpaired length with its sequence count."""
    remaining = {
        length: count
        for length, count in counts.items()
        if 3 * length > capacity and count
    }
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (remaining[longest] == 1)
        )
        packed_lengths = (longest, lengths[n_fitting - 1]) if n_fitting else (longest,)
        n_sequences = min(
            remaining[length] // packed_lengths.count(length)
            for length in packed_lengths
        )
        yield packed_lengths, n_sequences
        for length in packed_lengths:
            remaining[length] -= n_sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
