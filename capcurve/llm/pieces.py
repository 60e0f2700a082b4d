"""N-best SentencePiece encoding and lossless decoding.

The pieces that match a text form a lattice. A forward Viterbi pass computes the best score up to each
position. A backward A* search then uses those scores as an exact heuristic, so it completes paths
in descending score order (Nagata, 1994; Kudo, 2018).

The lattice splits into independent units, roughly one per word, wherever no piece can span two
adjacent bytes. The n best paths of a text differ from the best path only in the n - 1 units with the
smallest margin between their top two scores, so restricting the search to those units is still exact.
"""

import base64
import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from capcurve.llm.words import to_list_array, iter_batch_slices, utf8_bytes
from capcurve.session import apply_session_defaults

MODEL_FILE = "piece_bpe_32k.model"
# Scores are summed as integer multiples of this value, so ties are exact regardless of summation order.
SCORE_UNIT = 2.0**-20
# Units up to this length use vectorised segmentation; the rare longer ones are segmented individually.
SHORT_UNIT_BYTES = 64

_IDS_TYPE = pa.list_(pa.int32())
_CHANGE_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "changes": pa.list_(_CHANGE_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "score": pa.float64(), "alternatives": _ALTERNATIVES_TYPE}
)


@dataclass(frozen=True)
class Vocabulary:
    pieces: dict[str, tuple[tuple[int], int]]  # each piece's id and score
    longest_piece: int
    surfaces: list[bytes]  # decoded bytes, indexed by id
    byte_ids: list[int]
    byte_score: int
    spanned: (
        np.ndarray
    )  # whether a given byte pair can occur within a piece or character
    # Byte trie of the pieces. The n-th smallest edge key, 256 * parent + byte, leads to node n; the root is -1.
    trie_steps: np.ndarray
    trie_ids: np.ndarray  # -1 for non-terminal nodes
    trie_scores: np.ndarray


def piece_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's four best segmentations and check the encode/decode round trip."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = load_vocabulary()
    return encode_pieces(documents, vocabulary, n_best=4).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        "score",
        "alternatives",
        (decode_pieces(col("ids"), vocabulary) == coalesce("text", lit(""))).alias(
            "round_trip"
        ),
    )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to ``MODEL_FILE`` in ``TOKENIZER_DIR``.

    Unigram scores are log-probabilities and are used directly. BPE scores are only ranks, which
    cannot be meaningfully summed, so they are converted to probabilities using Zipf's law. The
    model's ids are preserved, but the best path may differ from the result of BPE merging.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    all_ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model needs byte fallback, or unknown characters could not be decoded again"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    texts = {
        i: model.id_to_piece(i).replace("▁", " ")
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }
    scores = [model.get_score(i) for i in texts]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(texts) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(texts) + 1)]

    pieces = {
        text: ((i,), round(score / SCORE_UNIT))
        for (i, text), score in zip(texts.items(), scores)
    }
    surfaces = [
        texts.get(i, "\ufffd" if model.is_unknown(i) else "").encode() for i in all_ids
    ]
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])

    spanned = np.zeros((256, 256), bool)
    spanned[:, 0x80:0xC0] = True
    for surface in surfaces:
        spanned[list(surface[:-1]), list(surface[1:])] = True

    terminals = {
        text.encode(): (ids[0], score) for text, (ids, score) in pieces.items()
    }
    prefixes = sorted(
        {piece[: end + 1] for piece in terminals for end in range(len(piece))},
        key=lambda p: (len(p), p),
    )
    nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], start=-1)}
    edge_keys = np.array([256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes])
    trie_ids, trie_scores = np.array(
        [terminals.get(prefix, (-1, 0)) for prefix in prefixes]
    ).T
    byte_score = round((min(scores) - 10) / SCORE_UNIT)
    max_length = max(map(len, pieces))
    return Vocabulary(
        pieces,
        max_length,
        surfaces,
        byte_ids,
        byte_score,
        spanned,
        edge_keys,
        trie_ids,
        trie_scores,
    )


def encode_pieces(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = 1
) -> DataFrame:
    """Add the ``n_best`` segmentations of the full ``text``, overwriting columns with the same names.

    - ids, score    the best segmentation and its log-probability
    - alternatives  the next best segmentations in order, each as a score and a diff against ``ids``;
                    ``apply_changes`` reconstructs one. A short text may have fewer than requested.

    A space is prepended, as in SentencePiece; no other normalisation is applied. Out-of-vocabulary
    characters use byte fallback. Ties are broken in favour of the longer last piece. Null or empty
    text yields no ids, score 0 and no alternatives. Only ``text`` is read, so document ids may be
    null, duplicate rows get identical results, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    apply_session_defaults(documents.sparkSession)

    @arrow_udf(from_arrow_type(_ENCODING_TYPE))
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_search = lru_cache(1 << 12)(
            lambda units: find_n_best_paths(vocabulary, units, n_best)
        )

        def encode_slice(texts: pa.Array) -> pa.StructArray:
            data, offsets = utf8_bytes(texts)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = ~vocabulary.spanned[data[:-1], data[1:]]
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            unit_offsets = np.searchsorted(boundaries, offsets)
            units = pa.LargeStringArray.from_buffers(
                len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
            )

            # Segment each distinct unit once and reuse the result for every occurrence.
            encoded = units.dictionary_encode()
            distinct_units = encoded.dictionary
            codes = encoded.indices.to_numpy()
            unit_ids, unit_scores, margins = _viterbi(vocabulary, distinct_units)
            ids = unit_ids.take(codes)
            scores = np.diff(
                np.concatenate([[0], np.cumsum(unit_scores[codes])])[unit_offsets]
            )
            id_offsets = ids.offsets.to_numpy()
            flat_ids = ids.values.to_numpy()

            alternatives = []
            for score, first, stop in zip(scores, unit_offsets, unit_offsets[1:]):
                candidates = np.sort(
                    first
                    + np.argsort(margins[codes[first:stop]], kind="stable")[
                        : n_best - 1
                    ]
                )
                base_ids = [
                    tuple(flat_ids[id_offsets[unit] : id_offsets[unit + 1]].tolist())
                    for unit in candidates
                ]
                starts = (id_offsets[candidates] - id_offsets[first]).tolist()
                fixed_score = score - unit_scores[codes[candidates]].sum()
                alternatives.append([])
                for path_score, path in cached_search(
                    tuple(distinct_units[i].as_py() for i in codes[candidates])
                ):
                    changes = [
                        (start, len(old), new)
                        for start, old, new in zip(starts, base_ids, path)
                        if new != old
                    ]
                    if changes and len(alternatives[-1]) < n_best - 1:
                        alternatives[-1].append(
                            ((fixed_score + path_score) * SCORE_UNIT, changes)
                        )
            best_ids = pa.ListArray.from_arrays(id_offsets[unit_offsets], ids.values)
            columns = [
                best_ids,
                scores * SCORE_UNIT,
                pa.array(alternatives, _ALTERNATIVES_TYPE),
            ]
            return pa.StructArray.from_arrays(columns, fields=list(_ENCODING_TYPE))

        for texts in batches:
            yield pa.concat_arrays(
                [
                    encode_slice(texts[chunk])
                    for chunk in iter_batch_slices(texts, 1 << 21)
                ]
            )

    prefixed_text = when(col("text") != "", concat(lit(" "), "text"))
    segmented = documents.withColumn("ids", segment(prefixed_text))
    return segmented.withColumns(
        {name: col("ids")[name] for name in _ENCODING_TYPE.names}
    )


def apply_changes(ids: Column, changes: Column) -> Column:
    """Reconstruct an alternative segmentation by applying its changes to the best segmentation's ids."""

    def splice(patched: Column, change: Column) -> Column:
        suffix = F.slice(patched, change.start + change["length"] + 1, size(patched))
        return concat(F.slice(patched, 1, change.start), change.ids, suffix)

    return aggregate(reverse(changes), ids, splice)


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to text. Null yields an empty string; unknown ids and invalid UTF-8 become U+FFFD."""
    # Spark constant-folds this lookup table. It is parsed as binary because a byte piece alone may be invalid UTF-8.
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in vocabulary.surfaces]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    decoded = array_join(
        transform(ids, lambda piece_id: get(surfaces, piece_id)), "", "\ufffd"
    )
    return regexp_replace(make_valid_utf8(coalesce(decoded, lit(""))), r"\A ", "")


def _viterbi(
    vocabulary: Vocabulary, units: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each unit's best ids, score, and margin over the second-best path (infinite if there is none).

    All units advance one byte at a time. Entry i of each state array describes the paths ending at byte i.
    """
    data, offsets = utf8_bytes(units)
    unit_starts, unit_ends = offsets[:-1], offsets[1:]
    best = np.full(len(data), -np.inf)
    second_best = np.full(len(data), -np.inf)
    last_id = np.zeros(len(data), np.int32)
    last_start = np.zeros(len(data), np.int64)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    byte_ids = np.array(vocabulary.byte_ids)

    def relax(
        starts: np.ndarray,
        length: int,
        ids: np.ndarray,
        scores: np.ndarray,
        is_unit_start: bool,
    ) -> None:
        ends = starts + length - 1
        total = scores if is_unit_start else scores + best[starts - 1]
        second_total = -np.inf if is_unit_start else scores + second_best[starts - 1]
        better = total > best[ends]
        second_best[ends] = np.maximum(
            np.maximum(second_best[ends], second_total), np.minimum(best[ends], total)
        )
        best[ends[better]], last_id[ends[better]], last_start[ends[better]] = (
            total[better],
            ids[better],
            starts[better],
        )

    is_short = unit_ends - unit_starts <= SHORT_UNIT_BYTES
    positions = unit_starts[is_short]
    limits = unit_ends[is_short]
    for offset in range((limits - positions).max(initial=0)):
        needs_fallback = np.ones(len(positions), bool)
        active = np.arange(len(positions))
        nodes = np.full(len(positions), -1)
        in_first_char = needs_fallback.copy()
        for length in count(1):
            edge_keys = 256 * nodes + data[positions[active] + length - 1]
            nodes = np.searchsorted(vocabulary.trie_steps, edge_keys).clip(
                max=len(vocabulary.trie_steps) - 1
            )
            matches = vocabulary.trie_steps[nodes] == edge_keys
            is_piece = matches & (vocabulary.trie_ids[nodes] >= 0)
            starts, terminals = positions[active[is_piece]], nodes[is_piece]
            relax(
                starts,
                length,
                vocabulary.trie_ids[terminals],
                vocabulary.trie_scores[terminals],
                not offset,
            )
            needs_fallback[active[is_piece & in_first_char]] = False

            in_first_char &= ~is_char_start[positions[active] + length]
            can_extend = matches & (positions[active] + length < limits[active])
            active = active[can_extend]
            nodes = nodes[can_extend]
            in_first_char = in_first_char[can_extend]
            if not len(active):
                break
        # Out-of-vocabulary characters use byte fallback, with the full score assigned to the first byte.
        unknown = positions[needs_fallback]
        relax(
            unknown,
            1,
            byte_ids[data[unknown]],
            vocabulary.byte_score * is_char_start[unknown],
            not offset,
        )
        positions, limits = (positions + 1)[positions + 1 < limits], limits[
            positions + 1 < limits
        ]

    on_path = np.zeros(len(data), bool)
    positions = unit_ends[is_short] - 1
    limits = unit_starts[is_short]
    while len(positions):
        on_path[positions] = True
        positions = last_start[positions] - 1
        positions, limits = positions[positions >= limits], limits[positions >= limits]

    for unit in np.flatnonzero(~is_short):
        (score, [ids]), *others = find_n_best_paths(
            vocabulary, (units[unit].as_py(),), 2
        )
        best[unit_ends[unit] - 1], second_best[unit_ends[unit] - 1] = score, (
            others[0][0] if others else -np.inf
        )
        id_slice = slice(unit_starts[unit], unit_starts[unit] + len(ids))
        on_path[id_slice], last_id[id_slice] = True, ids
    n_ids = np.diff(np.concatenate([[0], np.cumsum(on_path)])[offsets])
    return (
        to_list_array(last_id[on_path], n_ids),
        best[unit_ends - 1],
        best[unit_ends - 1] - second_best[unit_ends - 1],
    )


def find_n_best_paths(
    vocabulary: Vocabulary, units: tuple[str, ...], n_best: int
) -> list[tuple[int, list[tuple[int, ...]]]]:
    """Return the ``n_best`` paths through the units' concatenated lattice as (score, ids per unit), best first."""
    # Map each lattice position p, just after the p-th character, to its unit index and offset within that unit.
    locations = [
        None,
        *(
            (unit_idx, end)
            for unit_idx, unit in enumerate(units)
            for end in range(1, len(unit) + 1)
        ),
    ]

    def get_incoming_edges(position: int) -> list[tuple[int, tuple[int, ...], int]]:
        unit_idx, end = locations[position]
        unit, edges = units[unit_idx], []
        for length in range(min(end, vocabulary.longest_piece), 0, -1):
            if piece := vocabulary.pieces.get(unit[end - length : end]):
                edges.append((position - length, *piece))
        if not piece:
            fallback_ids = tuple(
                vocabulary.byte_ids[byte] for byte in unit[end - 1].encode()
            )
            edges.append((position - 1, fallback_ids, vocabulary.byte_score))
        return edges

    forward = [0]
    for position in range(1, len(locations)):
        forward.append(
            max(
                [
                    forward[start] + score
                    for start, _, score in get_incoming_edges(position)
                ]
            )
        )

    # A partial path runs from a position to the end. The forward score gives its best completion, so
    # its loss relative to the best path is exact and the queue can be pruned to the top n
    # candidates. Ties go to the path closest to completion.
    paths, tiebreaker = [], count()
    queue = [(0, len(forward) - 1, next(tiebreaker), None)]
    while queue and len(paths) < n_best:
        loss, position, _, tail = queue.pop(0)
        if position:
            for start, ids, score in get_incoming_edges(position):
                edge_loss = forward[position] - forward[start] - score
                queue.append(
                    (
                        loss + edge_loss,
                        start,
                        next(tiebreaker),
                        (locations[position][0], ids, tail),
                    )
                )
            queue = sorted(queue)[: n_best - len(paths)]
        else:
            ids_by_unit = [[] for _ in units]
            while tail:
                unit_idx, ids, tail = tail
                ids_by_unit[unit_idx] += ids
            paths.append((forward[-1] - loss, [tuple(ids) for ids in ids_by_unit]))
    return paths
