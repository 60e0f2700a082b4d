"""Encode an Arrow column to token ids with a ``tokenizers`` model, caching the ids of each distinct word.

A byte-level model pre-tokenizes text with a fixed regex and encodes each piece independently. Texts
are split into segments only where that regex always splits, so concatenating the segments' ids gives
exactly the ids of the full text. For any other kind of model, texts are encoded whole.
"""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from capcurve.llm.words import WHITESPACE_BYTES, to_list_array, utf8_bytes

# The cache is cleared once its segments and their ids exceed this size.
MEMO_BYTES = 1 << 25
_UNITS_PER_CALL = 512

_SPACE, _LETTER, _SIGN, _WIDE, _DOUBTFUL = range(5)
# Control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BEGIN_A_SPACE = bytes([*range(0x20), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Encodes texts without truncation using the JSON tokenizer ``definition``. Special tokens are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._kinds = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. A null text is treated as empty."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            byte_classes = self._kinds.take(data)
            current_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            same_text = ~is_boundary[1:-1]
            # Split before the last whitespace of a run, and between a letter and a following digit or symbol.
            is_boundary[:-2] |= (
                same_text
                & (current_class == _SPACE)
                & (next_class != _SPACE)
                & (next_class != _DOUBTFUL)
            )
            is_boundary[1:-1] |= (current_class == _LETTER) & (next_class == _SIGN)
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )

        if self._units.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        # Dictionary encoding orders values by first occurrence, so cached segments keep their indices.
        n_cached = len(self._units)
        dict_encoded = pa.concat_arrays([self._units, segments]).dictionary_encode()
        self._units = dict_encoded.dictionary
        uncached_batches = (
            self._units.slice(start, _UNITS_PER_CALL)
            for start in range(n_cached, len(self._units), _UNITS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_each, uncached_batches)]
        )
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            segments.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), token_counts)

    def _forget(self) -> None:
        self._units, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE_BYTES:
        return _SPACE
    if byte in _MAY_BEGIN_A_SPACE:
        return _DOUBTFUL
    if byte >= 0x80:
        return _WIDE
    return _LETTER if chr(byte).isalpha() else _SIGN
