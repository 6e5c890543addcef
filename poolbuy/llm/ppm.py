"""Language model scoring with prediction by partial matching (Cleary and Witten, 1984), pretrained on the corpus.

Each byte is encoded using the preceding bytes as context. If the byte is unseen in that context, the coder escapes
to a context one byte shorter and excludes the symbols already seen in the longer one. Escape probabilities use
Howard's method D, and lower-order contexts are counted with update exclusion.

The context trie is stored as one distributed table per depth and is never collected. Each ``key`` packs a context
and its next byte, with the oldest byte most significant, so its node and the lower-order node can be derived with
bit shifts and masks.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    first,
    lit,
    log10,
    shiftright,
    struct,
    try_divide,
    when,
)

from poolbuy.llm.blocks import (
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from poolbuy.llm.lookup import KeySpec, count_keys, sum_weights
from poolbuy.llm.scratch import materialize_and_free
from poolbuy.operators.frames import union_all

ORDER = 5
MAX_ORDER = 6
ALPHABET = 256

# Pads the initial context and marks the end of a text. This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"


def train(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Return the count ``n`` of every ``key``, as a model to persist and pass to ``score`` with the same order."""
    return count_keys(docs, _build_key_spec(order, 0), lit(True)).select("key", "n")


def score(
    docs: DataFrame,
    train_filter: Column | None = None,
    model: DataFrame | None = None,
    order: int = ORDER,
    max_broadcast_keys: int = 1_500_000,
) -> DataFrame:
    """Score each row using the counts in ``model`` plus counts from the rows matching ``train_filter``.

    Text is normalized by lowercasing ASCII letters and joining words with single spaces, and an end-of-text symbol
    is appended. Returns ``doc_id``, ``text_hash``, ``n_symbols``, ``score`` (log10 probability) and ``code_bits``
    (code length).

    Null text is treated as empty, so only its end-of-text symbol is scored. Null ids are preserved, and duplicate
    rows count separately in both training and scoring. With no training data, every symbol costs 8 bits.
    ``max_broadcast_keys`` limits the number of keys sent to each task and does not affect the result.
    """
    key_spec = _build_key_spec(order, max_broadcast_keys)
    counts = count_keys(
        docs, key_spec, lit(False) if train_filter is None else train_filter
    )
    if model is not None:
        combined = counts.unionByName(model.select("key", "n", lit(0).alias("uses")))
        counts = combined.groupBy("key").agg(
            F.sum("n").alias("n"), F.sum("uses").alias("uses")
        )
    log_probs = materialize_and_free(
        _compute_log_probabilities(materialize_and_free(counts), order)
    )
    code_bits = (-col("score") * math.log2(10)).alias("code_bits")
    scored = sum_weights(docs, key_spec, log_probs)
    return scored.select(
        "doc_id", "text_hash", col("n_keys").alias("n_symbols"), "score", code_bits
    )


def _build_key_spec(order: int, max_broadcast_keys: int) -> KeySpec:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    return KeySpec(
        partial(_encode_context_keys, order=order), "long", max_broadcast_keys
    )


def _encode_context_keys(texts: pa.Array, order: int) -> pa.LargeListArray:
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").cast(
        pa.binary()
    )
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(BOUNDARY * order, normalized, BOUNDARY, b"")
    )
    uint64_windows = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets) - order
    keys = (uint64_windows >> np.uint64(8 * (7 - order)))[
        concat_ranges(offsets[:-1], lengths)
    ]
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), keys.view(np.int64)
    )


def _compute_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return each used key with its ``score``: the log10 probability of its last byte given its context."""
    log_prob = _method_d_log_probability(
        col("n"), col("total"), col("symbols"), col("after_escape")
    )
    return (
        _add_trie_level_stats(counts, order)
        .filter("uses > 0")
        .select("key", "uses", log_prob.alias("score"))
    )


def _add_trie_level_stats(counts: DataFrame, depth: int) -> DataFrame:
    """Add the statistics needed for scoring to the ``counts`` of ``depth``-byte contexts.

    Adds each context's ``total`` count and number of distinct ``symbols``, plus the ``after_escape`` score for
    unseen bytes. A single shuffle co-locates each lower-order context (``parent``) with its child contexts. A
    context has at most 256 symbols and 256 children, so every group stays small.
    """
    is_seen = col("n") > 0

    def build_context_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            "total": F.sum("n").over(window),
            "symbols": count_if(is_seen).over(window),
        }

    if depth == 0:
        root = counts.withColumns(
            build_context_stats(Window.partitionBy(shiftright("key", 8)))
        )
        return root.withColumn("after_escape", -log10(ALPHABET - col("symbols")))

    with_suffix = counts.withColumn(
        "suffix", col("key").bitwiseAND(ALPHABET**depth - 1)
    )
    lower_order = with_suffix.groupBy(col("suffix").alias("key")).agg(
        count_if(is_seen).alias("n")
    )
    lower_order = _add_trie_level_stats(lower_order, depth - 1).select(
        col("key").alias("suffix"),
        struct("n", "total", "symbols", "after_escape").alias("shorter"),
    )
    by_parent = (
        union_all([with_suffix, lower_order])
        .withColumn("parent", shiftright("suffix", 8))
        .repartition("parent")
    )
    suffix_stats = first("shorter", ignorenulls=True).over(
        Window.partitionBy("parent", "suffix")
    )
    level = (
        by_parent.withColumn("shorter", suffix_stats)
        .filter("key IS NOT NULL")
        .withColumn("node", expr("key >> 8"))
    )

    context_window = Window.partitionBy("parent", "node")
    excluded = F.sum(when(is_seen, col("shorter.n")).otherwise(0)).over(context_window)
    after_escape = _method_d_log_probability(
        col("shorter.n"),
        col("shorter.total") - col("excluded"),
        col("shorter.symbols") - col("symbols"),
        col("shorter.after_escape"),
    )
    level = level.withColumns(
        {**build_context_stats(context_window), "excluded": excluded}
    )
    return level.select(
        *counts.columns,
        "total",
        "symbols",
        when(~is_seen, after_escape).alias("after_escape"),
    )


def _method_d_log_probability(
    n: Column, total: Column, symbols: Column, after_escape: Column
) -> Column:
    """Return a symbol's log10 probability under method D.

    Each distinct symbol contributes half a count to the escape. Escaping from an empty context costs nothing.
    """
    return (
        when(n > 0, log10(try_divide(n - 0.5, total)))
        .when(symbols > 0, log10(try_divide(symbols / 2, total)) + after_escape)
        .otherwise(after_escape)
    )
