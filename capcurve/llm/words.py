"""Tokenize an Arrow string column into 64-bit word hashes without creating Python strings.

All tokenizers in this package use ASCII separators only, so UTF-8 bytes can be split without
decoding. The collision probability for two distinct words or n-grams is about 2^-64.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """Word hashes and positions for a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    owners: np.ndarray  # per word: index of the text it belongs to
    positions: np.ndarray  # per word: zero-based position in its text
    remaining: (
        np.ndarray
    )  # per word: number of words left in its text, including itself
    counts: np.ndarray  # per text: word count

    @classmethod
    def of_texts(cls, hashes: np.ndarray, counts: np.ndarray) -> "Words":
        """Build from a flat, ordered array of word hashes and the word count of each text."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(hashes)) - (np.cumsum(counts) - counts)[text_indices]
        return cls(
            hashes, text_indices, positions, counts[text_indices] - positions, counts
        )

    def runs(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncating n-grams at the end of their text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return splitmix64_mix(ngram_hashes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_batch_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[slice]:
    """Slice a batch at text boundaries so memory use scales with the longest text, not the batch size."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text boundary offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes, stem_bytes: int | None = None
) -> Words:
    """Split texts on the ASCII ``separators`` and hash each word, or only its first ``stem_bytes`` bytes if set."""
    data, offsets = utf8_bytes(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.concatenate([[False], is_word_byte.take(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    lengths = lengths.clip(0, stem_bytes)

    # Hash eight bytes of every pending word per iteration, using a uint64 view with a one-byte stride.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
    pending_indices = np.arange(len(starts))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - byte_offset
        chunk = (
            uint64_view[starts[pending_indices] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = splitmix64_mix(hashes[pending_indices] ^ chunk)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Words.of_texts(hashes, np.diff(np.searchsorted(starts, offsets)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per text from flat values and per-text counts."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )
