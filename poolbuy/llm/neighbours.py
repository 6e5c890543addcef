"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH (Andoni et al., 2015).

Each unit vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. Every vector belongs to one bucket per table. A query probes its nearest buckets in each
table, and the candidates are reranked by exact cosine similarity.

Input rows have a ``vec_id`` and an ``embedding``. Rows with a null id, a null or zero embedding, or a null or
non-finite component are ignored. Shorter embeddings are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from poolbuy.llm.tiles import compare_in_buckets
from poolbuy.sources.scratch import materialize, materialize_with_metrics

TABLES = 12
BUCKET_VECTORS = 512
TARGET_RECALL = 0.98
SAMPLE_VECTORS = 256
TILE_SIZE = 1024

# If the data needs more probes per table than this, use fewer, larger buckets instead.
MAX_PROBES = 128

# Below this dimension, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_WIDTH = 32
_BLOCK_VALUES = 2**20
_SCORED_SCHEMA = "query_id long, vec_id long, score double"

# Well above the rounding error of a cosine similarity computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: ``tables`` hash tables of ``2**bits`` buckets, for vectors of up to ``width`` dimensions.

    A query searches ``probes`` buckets per table. ``recall`` is the recall measured on the fitting sample.
    """

    width: int
    bits: int
    tables: int = TABLES
    seed: int = 0
    probes: int = 1
    recall: float | None = None

    def nearest_buckets(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest buckets per table, nearest first.

        Bucket ids are unique across tables. Each id combines one axis from each of the rotations needed to fill
        ``bits``; the last rotation may use fewer axes.
        """
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        buckets_by_table = []
        bits_per_rotation = self.width.bit_length()
        for table in range(self.tables):
            buckets = np.zeros((len(unit_vectors), 1), np.int64)
            scores = np.zeros((len(unit_vectors), 1))
            for bit_offset in range(0, self.bits, bits_per_rotation):
                num_axes = 2 ** min(bits_per_rotation, self.bits - bit_offset)
                rotated = _rotate(
                    unit_vectors, np.random.RandomState([self.seed, table, bit_offset])
                )[:, : num_axes // 2]
                projections = np.hstack([rotated, -rotated])
                top_axes = np.argsort(-projections, axis=1, kind="stable")[:, :count]
                scores = np.hstack(
                    scores.T[:, :, None]
                    + np.take_along_axis(projections, top_axes, axis=1)
                )
                buckets = np.hstack(buckets.T[:, :, None] * num_axes + top_axes)
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                buckets = np.take_along_axis(buckets, top_idx, 1)
                scores = np.take_along_axis(scores, top_idx, 1)
            buckets_by_table.append(buckets * self.tables + table)
        return np.stack(buckets_by_table, axis=1)


def fit(
    vectors: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    tables: int = TABLES,
    bucket_vectors: int = BUCKET_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> LshConfig:
    """Fit an LSH config with about ``bucket_vectors`` per bucket and the fewest probes that meet ``target_recall``.

    Recall is measured on up to ``sample_vectors`` rows, whose exact ``k`` neighbours are found in one full scan.
    """
    vectors = _filter_valid_vectors(vectors)
    count, max_dim = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    width = max(2 ** math.ceil(math.log2(max_dim or 1)), _MIN_WIDTH)
    config = LshConfig(
        width,
        max(width.bit_length(), round(math.log2(max(count, 1) / bucket_vectors))),
        tables,
        seed,
    )
    sample = (
        vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(sample_vectors).toArrow()
    )
    ground_truth = (
        _find_exact_neighbours(sample, vectors, k, width).toArrow() if count else []
    )
    if not len(ground_truth):
        return config

    row_by_id = {vec_id: row for row, vec_id in enumerate(sample["vec_id"].to_pylist())}
    query_rows = [
        row_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()
    ]
    queries, neighbours = (
        _to_scaled_matrix(rows["embedding"].combine_chunks(), width)
        for rows in (sample, ground_truth)
    )
    for bits in range(config.bits, 0, -1):
        config = replace(config, bits=bits)
        hits = (
            config.nearest_buckets(queries, MAX_PROBES)[query_rows]
            == config.nearest_buckets(neighbours, 1)
        ).any(axis=1)
        recalls = np.maximum.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            probes = int(np.argmax(recalls >= target_recall)) + 1
            return replace(config, probes=probes, recall=float(recalls[probes - 1]))
    raise ValueError("The recall cannot exceed 1.")


def build_index(vectors: DataFrame, config: LshConfig) -> DataFrame:
    """Return each vector with its ``buckets``, one per table. Persist the index to reuse it in ``search_index``.

    Each row depends only on its own vector, so new vectors can be indexed separately and appended.
    """
    return _with_buckets(_filter_valid_vectors(vectors), config, 1)


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LshConfig,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Build a one-off index of ``vectors`` and query it with ``search_index``."""
    return search_index(
        queries, materialize(build_index(vectors, config)), k, config, tile_side
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    config: LshConfig,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Vectors with the query's own id are excluded, ties go to the smaller id, and duplicate rows count once. Queries
    with fewer than ``k`` results are retried with larger buckets until they have ``k`` or all vectors are searched.
    ``config`` must match the one used to build ``index``, except for the number of probes.
    """
    queries = _filter_valid_vectors(queries)
    results = None
    rerank = partial(_find_nearest_candidates, k=k, width=config.width)
    while True:
        query_buckets = materialize(_with_buckets(queries, config, config.probes))
        scored = compare_in_buckets(
            _explode_buckets(query_buckets),
            _explode_buckets(index),
            "vec_id",
            tile_side,
            rerank,
            _SCORED_SCHEMA,
        )
        results = materialize(
            _rank_top_k(
                scored if results is None else scored.unionByName(results.drop("rank")),
                k,
            )
        )
        if config.probes == 2**config.bits:
            break
        completed = results.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        queries, metrics = materialize_with_metrics(
            queries.join(completed, "vec_id", "left_anti"), count=F.count("*")
        )
        if not metrics["count"]:
            break
        bits = max(config.bits - 3, 0)
        config = replace(config, bits=bits, probes=min(config.probes, 2**bits))
        index = materialize(build_index(index, config))
    return results.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding that contains no nulls.

    Spark orders NaN above all other numbers, so checking the min and max is enough to detect non-finite values.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _with_buckets(vectors: DataFrame, config: LshConfig, count: int) -> DataFrame:
    """Add a ``buckets`` column with each vector's ``count`` nearest buckets per table."""
    buckets_per_vector = config.tables * count

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(
            batches, max(_BLOCK_VALUES // (buckets_per_vector * config.width), 1)
        ):
            buckets = config.nearest_buckets(
                _to_scaled_matrix(block["embedding"], config.width), count
            ).ravel()
            offsets = buckets_per_vector * np.arange(len(block) + 1)
            yield block.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets)
            )

    embedding_type = dict(vectors.dtypes)["embedding"]
    return vectors.mapInArrow(
        hash_batches, f"vec_id long, embedding {embedding_type}, buckets array<long>"
    )


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    return hashed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _find_exact_neighbours(
    sample: pa.Table, vectors: DataFrame, k: int, width: int
) -> DataFrame:
    """Find the exact neighbours of a small query sample by brute force, including their ``embedding``."""
    queries = sample.combine_chunks().to_batches()[0]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches, _BLOCK_VALUES // max(len(queries), width)):
            yield _find_nearest_candidates(
                queries, block, k, width, carried=("embedding",)
            )

    return _rank_top_k(
        vectors.mapInArrow(
            scan_batches,
            f"{_SCORED_SCHEMA}, embedding {dict(vectors.dtypes)['embedding']}",
        ),
        k,
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct matches. A pair found in several tables has one score and dense rank."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scored.withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= k)
        .distinct()
    )


def _find_nearest_candidates(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    k: int,
    width: int,
    carried: tuple[str, ...] = (),
) -> pa.RecordBatch:
    """Return the ``k`` nearest candidates for each query.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on a pair's position in the
    matrix, so scores are recomputed pairwise to give identical vectors identical scores in every task.
    """
    query_vecs, candidate_vecs = _to_scaled_matrix(
        queries["embedding"], width
    ), _to_scaled_matrix(candidates["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        unique_idx = np.unique(
            np.column_stack([ids, candidate_vecs.view(np.int64)]),
            axis=0,
            return_index=True,
        )[1]
        candidates, candidate_vecs, ids = (
            candidates.take(unique_idx),
            candidate_vecs[unique_idx],
            ids[unique_idx],
        )
    query_norms, candidate_norms = (
        np.sqrt((matrix * matrix).sum(axis=1))
        for matrix in (query_vecs, candidate_vecs)
    )

    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(
        is_not_self,
        (query_vecs / query_norms[:, None])
        @ (candidate_vecs / candidate_norms[:, None]).T,
        -2.0,
    )
    kth = max(len(ids) - k, 0)
    rows, columns = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
    )
    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * width // _BLOCK_VALUES + 1
    )
    dot_products = np.concatenate(
        [
            (query_vecs[rows[chunk]] * candidate_vecs[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    scores = dot_products / (query_norms[rows] * candidate_norms[columns])

    top_idx = np.lexsort((ids[columns], -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    results = {
        "query_id": query_ids[rows[top_idx]],
        "vec_id": ids[columns[top_idx]],
        "score": scores[top_idx],
    }
    return pa.record_batch(
        results | {name: candidates[name].take(columns[top_idx]) for name in carried}
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _to_scaled_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling rows by powers of two so squaring cannot overflow or underflow."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _rotate(vectors: np.ndarray, rng: np.random.RandomState) -> np.ndarray:
    """Apply three rounds of random sign flips and Hadamard transforms. This also scales all vectors uniformly."""
    width = vectors.shape[1]
    rotated = vectors.T.copy()
    for signs in rng.choice([-1.0, 1.0], (3, width, 1)):
        rotated *= signs
        for stride in (2**bit for bit in range(width.bit_length() - 1)):
            low, high = rotated.reshape(-1, 2, stride * len(vectors)).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
    return rotated.T
