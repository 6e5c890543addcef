import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from poolbuy.llm import jobs, neighbours

INVALID_VECTORS = list(
    zip(
        range(100, 400, 50),
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]],
    )
)


def write_vectors(data_dir, rows, dtype=pa.float32()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = pa.array([row[1] for row in rows], pa.list_(dtype))
    extra_columns = dict.fromkeys(
        ["bucket", "tile", "score", "rank", "query_id"], ids.cast(pa.string())
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": embeddings, **extra_columns}),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


def group_by_query(results_df):
    matches_by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def recall_against_brute_force(results, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert set(results) == set(ids[ids % 50 == 0])
    for query_id, matches in results.items():
        cosines = dict(
            zip(
                ids.tolist(), (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
            )
        )
        del cosines[query_id]
        assert len(matches) == 5 and matches == sorted(
            matches, key=lambda match: (-match[1], match[0])
        )
        assert [score for _, score in matches] == pytest.approx(
            [cosines[vec_id] for vec_id, _ in matches], abs=1e-14
        )
        hits += len(
            set(sorted(cosines, key=lambda vec_id: (-cosines[vec_id], vec_id))[:5])
            & set(dict(matches))
        )
    return hits / (5 * len(results))


def test_recall_on_sample_data(spark, sample):
    assert (
        recall_against_brute_force(
            group_by_query(jobs.find_neighbours(spark, sample)), sample
        )
        >= 0.9
    )


def test_recall_with_two_rotations_per_table_and_skewed_bucket(spark, tmp_path):
    vectors = np.random.RandomState(0).normal(size=(4000, 24))
    vectors[::3] = vectors[0]
    data_dir = write_vectors(tmp_path, list(enumerate(vectors.tolist())))
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    lsh = neighbours.fit(df, 5, bucket_vectors=8)
    results = group_by_query(
        neighbours.search(df.filter("vec_id % 50 = 0"), df, 5, lsh, tile_side=20)
    )

    assert lsh.bits == 9 and lsh.probes < 2**lsh.bits / 20
    assert recall_against_brute_force(results, data_dir) >= 0.9
    assert [vec_id for vec_id, _ in results[0]] == [3, 6, 9, 12, 15]


def test_fit_uses_larger_buckets_to_meet_recall_within_probe_limit(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_PROBES", 2)
    vectors = spark.read.parquet(f"{sample}/embeddings.parquet")
    lsh = neighbours.fit(vectors, 5)
    results = group_by_query(
        neighbours.search(vectors.filter("vec_id % 50 = 0"), vectors, 5, lsh)
    )
    assert (
        lsh.probes <= 2
        and 1 < lsh.bits < 7
        and recall_against_brute_force(results, sample) >= 0.9
    )


def test_incrementally_built_index_matches_direct_search(spark, tmp_path):
    data_dir = write_vectors(
        tmp_path,
        list(enumerate(np.random.RandomState(2).normal(size=(120, 16)).tolist())),
    )
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    lsh = neighbours.LshConfig(32, bits=6, tables=2)
    for predicate in ("vec_id < 70", "vec_id >= 70"):
        neighbours.build_index(vectors.filter(predicate), lsh).write.parquet(
            f"{data_dir}/index", mode="append"
        )
    index = spark.read.parquet(f"{data_dir}/index")
    queries = vectors.filter("vec_id < 9")

    results = group_by_query(neighbours.search_index(queries, index, 8, lsh))
    assert index.filter("size(buckets) = 2").count() == 120
    assert [len(matches) for matches in results.values()] == [8] * 9
    assert results == group_by_query(neighbours.search(queries, vectors, 8, lsh))


def test_ranks_edge_case_vectors_and_skips_invalid_ones(spark, tmp_path):
    valid = [
        (0, [1.0, 0.0]),
        (7, [1e300, 1e300]),
        *[(3, [1e-300, 1e-300])] * 6,
        (4, [-2.0]),
        (50, [0.0, 0.0, 5.0]),
    ]
    data_dir = write_vectors(
        tmp_path, [*valid, *INVALID_VECTORS, (None, [1.0, 0.0])], pa.float64()
    )
    results = group_by_query(jobs.find_neighbours(spark, data_dir))
    assert set(results) == {0, 50}
    assert dict(results[0]) == pytest.approx(
        {3: math.sqrt(0.5), 7: math.sqrt(0.5), 50: 0.0, 4: -1.0}
    )
    assert results[50] == [(0, 0.0), (3, 0.0), (4, 0.0), (7, 0.0)]


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(0, [1.0])]], ids=["empty", "unusable", "alone"]
)
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    assert jobs.find_neighbours(spark, write_vectors(tmp_path, rows)).collect() == []


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    lsh = neighbours.LshConfig(width=32, bits=8, tables=3)
    vectors = np.random.RandomState(1).normal(size=(20, 32))
    probed_buckets = lsh.nearest_buckets(vectors, 256)
    assert (probed_buckets[:, :, :5] == lsh.nearest_buckets(3 * vectors, 5)).all()
    assert (probed_buckets[:, :, -1:] == lsh.nearest_buckets(-vectors, 1)).all()
    assert all(len(np.unique(buckets)) == 3 * 256 for buckets in probed_buckets)
