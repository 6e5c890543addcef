"""Helpers for processing text within a task as bounded-size Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks, each holding one full text plus at most ``block_bytes`` of additional texts."""
    for batch in batches:
        if len(batch):
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
            for start, stop in pairwise([0, *split_indices, len(batch)]):
                yield batch.slice(start, stop - start)
        # Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_word)[parts.offsets], parts.values.filter(is_word)
    )
