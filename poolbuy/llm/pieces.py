"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from poolbuy.llm import documents
from poolbuy.llm.blocks import split_into_blocks, lengths_to_offsets, concat_ranges
from poolbuy.llm.segments import SegmentCache, spans_segments

ID_BYTES = 4
_SEGMENTS_PER_CALL = 512


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: bytes, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``capacity`` tokens; the first may be shorter.

    ``tokenizer_json`` is a byte-level BPE tokenizer serialized by the ``tokenizers`` library. Returns ``doc_id``,
    the 0-based ``piece`` index, its ``start`` offset in the document, its ``length``, and ``token_ids`` as
    little-endian uint32 values. Null or empty text yields one piece containing only the EOS token. Null ids and
    duplicate rows are preserved.
    """
    _check_tokenizer(tokenizer_json)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = None
        for block in split_into_blocks(batches):
            cache = cache or SegmentCache(
                partial(_encode, Tokenizer.from_buffer(broadcast_tokenizer.value)),
                "<u4",
            )
            ids, offsets = cache.apply(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1

            num_pieces = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(block)), num_pieces)
            piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            ends = doc_lengths[rows] - (num_pieces[rows] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            buffers = [
                None,
                pa.py_buffer(ID_BYTES * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.large_binary(), len(rows), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(documents.doc_id(), documents.text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _check_tokenizer(tokenizer_json: bytes) -> None:
    """Raise ``ValueError`` unless tokenizing segment by segment is equivalent to tokenizing the full text."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or any(
        map(spec.get, ("normalizer", "truncation", "padding"))
    )
    spans_words = any(
        spans_segments(token["content"]) or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if not splits_words or modifies_text or spans_words:
        raise ValueError(
            "The tokenizer must be byte-level, split at words, and not normalize, pad or truncate."
        )


def _encode(tokenizer: Tokenizer, segments: list[str]) -> list[bytes]:
    batches = (
        segments[start : start + _SEGMENTS_PER_CALL]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL)
    )
    encoded = (
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]
