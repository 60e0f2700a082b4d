import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id
from tokenizers import Tokenizer

from capcurve.llm import tokens
from capcurve.llm.packing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_FILE,
    pack_documents,
    packed_pieces,
    assign_pieces_to_sequences,
    plan_packing,
)
from capcurve.llm.ranks import with_global_rank
from capcurve.llm.tokens import TextEncoder
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    write_tables,
)
from tests.support import make_df, read_raw_rows, values

WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()]
EDGE_CASE_FRAGMENTS = (
    WHITESPACE_CHARS
    + [*" \naZs7'.<|é中😀\x00«–", "  ", "'ll", " the", "<|endoftext|>"] * 3
)
PIECES_SCHEMA = "doc_id long, piece int, length long"


def read_tokenizer_definition(file: str = TOKENIZER_FILE) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / file).read_text(encoding="utf-8")


def make_reference_encoder(file: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if paired_length := next(
            (length for length in large_lengths if length + bins[-1][0] <= capacity),
            None,
        ):
            large_lengths.remove(paired_length)
            bins[-1].append(paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            bin_lengths for bin_lengths in bins if sum(bin_lengths) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def assert_contiguous(placements: list[tuple], capacity: int) -> int:
    """Assert that (sequence, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence]) and offset + length <= capacity
        sequences[sequence].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, file):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 30_000)
    rng = random.Random(0)
    encoder = TextEncoder(read_tokenizer_definition(file))
    reference_encode = make_reference_encoder(file)
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(200)
        ]
        for _ in range(20)
    ]
    for texts in [
        [None],
        ["x"],
        *batches,
        EDGE_CASE_TEXTS,
        [generate_text(1, 500, "eu")],
    ]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )


@given(st.data(), st.integers(1, 40))
@settings(max_examples=300, deadline=None)
def test_packing_plan_matches_sequential_packing(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    sequences = defaultdict(list)
    for placement in plan_packing(counts, capacity):
        for sequence in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert placement.offset == sum(sequences[sequence])
            sequences[sequence] += [placement.length] * placement.each
    assert sequences == dict(
        enumerate(pack_sequentially(list(Counter(counts).elements()), capacity))
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    placed_counts = Counter()
    for placement in plan:
        placed_counts[placement.length] += placement.sequences * placement.each
    assert placed_counts == counts
    assert len(plan) < 4 * 2048


def test_packing_preserves_all_tokens(spark):
    reference_encode = make_reference_encoder()
    capacity = 64
    # Lengths around the boundary where the end-of-document token needs its own piece.
    boundary_texts = [" the" * length for length in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        LONG_TEXT,
        *(generate_text(seed, seed % 30) for seed in range(90)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    documents = make_df(spark, rows, TEXTS_SCHEMA).withColumns(
        dict.fromkeys(["ids", "length", "offset"], lit("clash"))
    )

    expected = []
    for doc_id, text in rows:
        ids = [*reference_encode(text), 9]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        expected += [
            (doc_id, piece, ids[max(end - capacity, 0) : end])
            for piece, end in enumerate(ends)
        ]

    actual, placements = [], []
    for sequence in pack_documents(
        documents.repartition(3), capacity=capacity, end_id=9
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sequence.n_tokens
        actual += [
            (p.doc_id, p.piece, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
        placements += [
            (sequence.sequence_id, p.offset, p.length) for p in sequence.pieces
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    partial_lengths = [len(ids) for _, _, ids in expected if len(ids) < capacity]
    assert assert_contiguous(placements, capacity) == len(expected) - len(
        partial_lengths
    ) + len(pack_sequentially(partial_lengths, capacity))


def test_assignment_breaks_ties_by_id_for_any_partitioning_and_preserves_extra_columns(
    spark,
):
    rows = [(doc_id, 0, 4) for doc_id in (5, None, 3, 4)] + [
        (1, 0, 6),
        (2, 0, 2),
        (2, 1, 10),
    ]
    pieces = make_df(spark, rows, PIECES_SCHEMA).withColumns(
        dict.fromkeys(["rank", "row", "bucket", "offset"], lit(7))
    )
    for n_partitions in (1, 5):
        assigned = assign_pieces_to_sequences(
            pieces.repartition(n_partitions), capacity=10
        )
        assert assigned.columns == [
            "doc_id",
            "piece",
            "length",
            "rank",
            "row",
            "bucket",
            "sequence_id",
            "offset",
        ]
        assert values(assigned, "sequence_id", "offset", "doc_id") == [
            (0, 0, 2),
            (1, 0, 1),
            (1, 6, None),
            (2, 0, 3),
            (2, 4, 4),
            (2, 8, 2),
            (3, 0, 5),
        ]


def test_assignment_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces_to_sequences(
            make_df(
                spark, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)], PIECES_SCHEMA
            ),
            capacity=10,
        )


def test_global_rank_spreads_tied_rows_across_partitions(spark):
    ranked = with_global_rank(
        spark.range(400_000).select(lit(1).alias("length")), ["length"], "rank"
    )
    partition_stats = values(
        ranked.groupBy(spark_partition_id()).agg(F.min("rank"), count("*")),
        "min(rank)",
        "count(1)",
    )
    assert len(partition_stats) > 2
    assert [min_rank for min_rank, _ in partition_stats] + [400_000] == [
        0,
        *accumulate(size for _, size in partition_stats),
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert packed_pieces(spark, write_tables(tmp_path)).collect() == []


def test_packed_pieces_have_correct_checksums_and_high_utilization(spark, medium):
    reference_encode = make_reference_encoder()
    ids_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 0], "<u4")
        for row in read_raw_rows(medium, "documents")
    }
    result = packed_pieces(spark, medium)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    pieces = result.collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(p.length for p in pieces) == total_tokens
    assert (
        assert_contiguous([(p.sequence_id, p.offset, p.length) for p in pieces], 2048)
        < 1.01 * total_tokens / 2048
    )
