"""Compute exact token counts for every prefix of a text, using dynamic programming over a BPE vocabulary.

Truncating a text changes its final tokens, so prefix counts cannot be derived from the full text's encoding.
However, dropping the last token of an encoding gives the encoding of the remaining text, and a token sequence is a
valid encoding if and only if every adjacent pair is. So exactly one of the pieces ending at a position is
compatible with the last token of the preceding prefix, and the count there is the prefix's count plus the piece's.

Storing the counts alongside the text turns truncation and token budget queries into lookups that need no tokenizer.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)

from poolbuy.llm import documents
from poolbuy.llm.blocks import split_into_blocks
from poolbuy.llm.segments import SegmentCache, spans_segments

# SentencePiece's space marker, and a Unicode noncharacter that does not occur in any piece.
SPACE_SIGN = "\u2581"
_BARRIER = "\U0010ffff"

_CACHED_PAIRS = 2**18


def count_prefixes(docs: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, whose element i is the token count of the first i characters.

    ``model`` must be a SentencePiece BPE model with byte fallback that adds a leading space and applies no other
    normalization. BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    text is treated as empty and yields ``[0]``. Null ids and duplicate rows are preserved.
    """
    _PrefixCounter(model).check_model()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def add_prefix_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = None
        for block in split_into_blocks(batches):
            cache = cache or SegmentCache(
                _PrefixCounter(broadcast_model.value).steps_of_all, "h"
            )
            deltas, offsets = cache.apply(
                pc.binary_join_element_wise("", block["text"].cast(pa.string()), " ")
            )
            starts = offsets[:-1]
            totals = np.cumsum(deltas, dtype=np.int32)
            totals -= np.repeat(totals[starts] - deltas[starts], np.diff(offsets))
            # The leading space's slot represents the empty prefix, which gets no leading space and has no tokens.
            totals[starts] = 0
            yield block.append_column(
                "prefix_tokens", pa.ListArray.from_arrays(offsets, totals)
            )

    texts = docs.select(documents.doc_id(), documents.text())
    return texts.mapInArrow(
        add_prefix_counts, "doc_id long, text string, prefix_tokens array<int>"
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1)


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    return get("prefix_tokens", least(lit(num_chars), size("prefix_tokens") - 1))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Token counts can decrease as a word grows, so every prefix is checked.
    """
    counts = col("prefix_tokens")
    pos_from_end = array_position(
        transform(reverse(counts), lambda count: count <= budget), True
    )
    return size(counts) - when(total_tokens() <= budget, 1).otherwise(
        nullif(pos_from_end, lit(0)).cast("int")
    )


def truncated_to(budget: Column | int) -> Column:
    """Return the longest prefix with at most ``budget`` tokens, or null if ``budget`` is negative."""
    return left("text", longest_prefix_within(budget))


class _PrefixCounter:
    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._skipped = len(processor.encode(_BARRIER))
        self._pieces = ahocorasick.Automaton()
        pieces = [
            piece.replace(SPACE_SIGN, " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        for token_id, ids in enumerate(
            processor.encode([_BARRIER + piece for piece in pieces], num_threads=1)
        ):
            if ids[self._skipped :] == [token_id] and len(pieces[token_id]) > 1:
                self._pieces.add_word(pieces[token_id], pieces[token_id])
        self._pieces.make_automaton()
        self._ids_of = lru_cache(_CACHED_PAIRS)(self._encode)
        self._stay_apart = lru_cache(_CACHED_PAIRS)(
            lambda first, second: self._encode(first + second)
            == self._ids_of(first) + self._ids_of(second)
        )

    def check_model(self) -> None:
        """Raise ``ValueError`` if the model normalizes text, merges across words, lacks byte fallback or is not BPE."""
        probe = f"\ufb01  A\n{_BARRIER} "
        is_verbatim = self._library.normalize(probe) == f" {probe}".replace(
            " ", SPACE_SIGN
        )
        if not is_verbatim or self._library.unk_id() in self._library.encode(probe):
            raise ValueError(
                "The model must have byte fallback, add a leading space and normalize nothing."
            )
        if any(map(spans_segments, self._pieces.keys())):
            raise ValueError("The model's pieces must not reach across words.")
        # Only unigram models support n-best encoding.
        with suppress(RuntimeError):
            self._library.nbest_encode(probe, nbest_size=2)
            raise ValueError("The model must be of the BPE type.")

    def steps_of_all(self, segments: list[str]) -> list[bytes]:
        return [self._steps(segment.replace(SPACE_SIGN, " ")) for segment in segments]

    def _encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids without adding a leading space."""
        return self._library.encode(_BARRIER + text)[self._skipped :]

    def _steps(self, segment: str) -> bytes:
        """Return per-character token count deltas. A character is encoded alone if no longer piece can end there."""
        last_pieces = ["", *segment]
        is_compatible = self._stay_apart
        matched_end = -1
        for end, piece in self._pieces.iter(segment):
            if end != matched_end and is_compatible(
                last_pieces[end + 1 - len(piece)], piece
            ):
                last_pieces[end + 1], matched_end = piece, end
        counts = [0]
        deltas = array("h")
        encode_cached = self._ids_of
        for piece in last_pieces[1:]:
            count = counts[-len(piece)] + len(encode_cached(piece))
            deltas.append(count - counts[-1])
            counts.append(count)
        return deltas.tobytes()
