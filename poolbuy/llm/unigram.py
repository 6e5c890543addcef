"""Unigram language model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from poolbuy.llm.blocks import split_words
from poolbuy.llm.lookup import KeySpec, count_keys, sum_weights
from poolbuy.llm.scratch import materialize_and_free

# Appended to every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""


def score(
    docs: DataFrame,
    train_filter: Column,
    smoothing: float = 0.1,
    max_common: int = 400_000,
) -> DataFrame:
    """Score every row using token counts from the rows that match ``train_filter``.

    Tokens are ASCII-lowercased words plus an end token. Returns ``doc_id``, ``text_hash``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``score`` (a log10 probability). Null text is
    treated as empty, and duplicate rows are counted and scored each time. With no training data, all scores are 0.
    ``max_common`` limits the number of tokens sent to each task and does not affect the result.
    """
    token_spec = KeySpec(_tokens, "string", max_common)
    counts = materialize_and_free(count_keys(docs, token_spec, train_filter))
    n = col("n")
    total_tokens, vocab_size = counts.agg(zeroifnull(F.sum(n)), count_if(n > 0)).first()
    log_probability = log10(
        (n + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
    )
    weights = counts.select(
        "key",
        "uses",
        (n > 0).cast("double").alias("n_known"),
        log_probability.alias("score"),
    )
    return sum_weights(docs, token_spec, weights).select(
        "doc_id",
        "text_hash",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _tokens(texts: pa.Array) -> pa.LargeListArray:
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy()
    word_count = len(words.values)
    tokens = pa.concat_arrays([words.values, pa.array([END_TOKEN])])
    indices = np.insert(np.arange(word_count), offsets[1:], word_count)
    return pa.LargeListArray.from_arrays(
        offsets + np.arange(len(offsets)), tokens.take(indices)
    )
