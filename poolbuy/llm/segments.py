"""Per-task caching that avoids tokenizing the same word repeatedly.

Subword tokenizers that attach a space to the following word never merge across that space, across a single
newline, or between a letter and a following period or comma. Text can therefore be split at these boundaries into
segments that tokenize independently of their context, and most segments are cache hits.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from poolbuy.llm.blocks import get_string_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A task's segment cache is cleared once its estimated size exceeds this limit.
_CACHE_BYTES = 64 * 2**20
_ENTRY_BYTES = 140


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_bytes()


def spans_segments(token: str) -> bool:
    """Return whether ``token`` could cross a segment boundary, making its vocabulary unsafe for segment caching."""
    return re.search(r"\S[ \n]|\n[A-Za-z]|[A-Za-z][.,]", token) is not None


class SegmentCache:
    """Encodes whole texts by memoizing ``encode``, which maps segments to ``dtype`` arrays serialized as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], dtype: str):
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all segments and each text's offsets into them."""
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        data, offsets = get_string_buffers(texts)
        boundaries = _find_segment_boundaries(data, offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_array = segments.dictionary_encode()
        distinct_segments = dict_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()

        cache_misses = [
            segment for segment in distinct_segments if segment not in self._known
        ]
        results = self._encode(cache_misses)
        self._known.update(zip(cache_misses, results))
        self._bytes += (
            _ENTRY_BYTES * len(cache_misses)
            + sum(map(len, cache_misses))
            + sum(map(len, results))
        )

        encoded = pa.array(
            list(map(self._known.get, distinct_segments)), pa.large_binary()
        ).take(dict_array.indices)
        values, value_offsets = get_string_buffers(encoded)
        return (
            values.view(self._dtype),
            value_offsets[np.searchsorted(boundaries, offsets)] // self._dtype.itemsize,
        )


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of every segment, followed by the end offset of the last one."""

    def byte_at(positions: np.ndarray) -> np.ndarray:
        return data.take(positions, mode="clip")

    def is_letter(positions: np.ndarray) -> np.ndarray:
        lower = byte_at(positions) | 0x20
        return (ord("a") <= lower) & (lower <= ord("z"))

    # In UTF-8, whitespace and the tokenizer's space marker are one byte <= 0x20, two led by 0xC2, or three by 0xE1-0xE3.
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (byte_at(separators - lag) for lag in (1, 2, 3))
    separators = separators[
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    line_starts = separators[data[separators] == ord("\n")] + 1
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate(
            [
                offsets,
                separators,
                line_starts[is_letter(line_starts)],
                punctuation[is_letter(punctuation - 1)],
            ]
        )
    ] = True
    return np.flatnonzero(is_boundary)
