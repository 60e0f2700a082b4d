import random
import struct

import pytest
import sentencepiece
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    transform,
    try_element_at,
)

from capcurve.llm.pieces import (
    SCORE_UNIT,
    apply_changes,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
    piece_segmentations,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, TEXTS_SCHEMA, write_tables
from tests.support import make_df, read_raw_rows, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def collect_segmentations(
    spark, texts: list, vocabulary, n_best: int
) -> list[tuple[list, list]]:
    """Return the scores and token ID lists of each text's n-best segmentations, highest score first."""
    encoded = encode_pieces(
        make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), vocabulary, n_best
    )
    alternative_ids = transform(
        "alternatives",
        lambda alternative: apply_changes(col("ids"), alternative.changes),
    )
    ranked = encoded.select(
        concat(array("score"), "alternatives.score"),
        concat(array("ids"), alternative_ids),
    )
    return [tuple(row) for row in ranked.collect()]


def enumerate_segmentations(text: str, vocabulary) -> list[tuple[int, tuple]]:
    if not text:
        return [(0, ())]
    prefixes = [
        (end, vocabulary.pieces.get(text[:end])) for end in range(1, len(text) + 1)
    ]
    if not prefixes[0][1]:
        prefixes[0] = 1, (
            tuple(vocabulary.byte_ids[byte] for byte in text[0].encode()),
            vocabulary.byte_score,
        )
    return [
        (piece[1] + score, piece[0] + ids)
        for end, piece in prefixes
        if piece
        for score, ids in enumerate_segmentations(text[end:], vocabulary)
    ]


def test_n_best_matches_brute_force(spark, vocabulary):
    texts = [
        "a",
        "the then",
        "in in in in",
        "to be, or\nnot",
        "aaaaaaaaaa",
        "é🦜 x   y",
        "I a I a I a I",
    ]
    for text, (scores, id_lists) in zip(
        texts, collect_segmentations(spark, texts, vocabulary, n_best=6)
    ):
        score_by_ids = {
            ids: score * SCORE_UNIT
            for score, ids in enumerate_segmentations(f" {text}", vocabulary)
        }
        assert scores == sorted(score_by_ids.values(), reverse=True)[:6]
        assert scores == [score_by_ids.pop(tuple(ids)) for ids in id_lists]


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        payload = b"\n%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%b" % (len(payload), payload)

    # Build the model protobuf by hand: the pieces, then options that enable byte fallback and preserve whitespace.
    rng = random.Random(1)
    entries = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [
        serialize_piece(piece, -rng.uniform(1, 9), 1)
        for piece in "▁ a b c d ▁a ▁c ab bc cd abc ▁cd ▁d da".split()
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        b"".join(entries) + b"\x12\x05\x18\x01\x98\x02\x01" + b"\x1a\x02\x20\x00"
    )

    texts = ["abcd", "cda  abc", "dab cd"]
    expected = [
        sentencepiece.SentencePieceProcessor(str(path)).nbest_encode_as_ids(text, 5)
        for text in texts
    ]
    assert [
        ids
        for _, ids in collect_segmentations(
            spark, texts, load_vocabulary(str(path)), n_best=5
        )
    ] == expected


def test_edge_case_segmentations_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> </s>",
        "  two  spaces ",
        "twice",
        "twice",
        LONG_TEXT,
    ]
    documents = make_df(
        spark, [(None, text) for text in texts], TEXTS_SCHEMA
    ).withColumns({"ids": lit(1), "score": lit("")})
    encoded = encode_pieces(documents, vocabulary, n_best=3)
    # A text that can be segmented in only one way has no alternative.
    last_ids = coalesce(
        apply_changes(col("ids"), try_element_at("alternatives", lit(-1)).changes),
        "ids",
    )
    decoded = encoded.select(
        *(decode_pieces(ids, vocabulary) for ids in (col("ids"), last_ids)), "score"
    ).collect()
    assert [row[:2] for row in decoded] == [(text or "", text or "") for text in texts]
    assert decoded[0].score == decoded[1].score == 0


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    letter_id = vocabulary.pieces["x"][0][0]
    ids_df = make_df(
        spark,
        [([1, letter_id, 2],), ([0, -5, 10**6, None],), ([vocabulary.byte_ids[0xE2]],)],
        "ids array<int>",
    )
    decoded = ids_df.select(decode_pieces(col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == ["x", "\ufffd" * 4, "\ufffd"]


def test_piece_segmentations_round_trips_sample_data_and_handles_empty_input(
    spark, small, tmp_path
):
    assert values(piece_segmentations(spark, small), "round_trip") == [True] * len(
        read_raw_rows(small, "documents")
    )
    assert piece_segmentations(spark, write_tables(tmp_path)).collect() == []
