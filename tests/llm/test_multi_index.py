"""Test the inverted multi-index against brute-force nearest neighbor search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.multi_index import (
    Codebooks,
    build_index,
    calibrate_depth,
    measure_recall,
    search,
)
from gaugeflow.sources.workspace import create_literal_df


def table(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    vectors_df = create_literal_df(
        spark, records, "vec_id long, embedding array<float>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(["cell", "shard", "score", "rank"], F.lit("extra"))
    )


def brute_force_knn(vectors: dict, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbors = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbors


def test_walk_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.walk(query)) == np.argsort(distances).tolist()


@pytest.mark.parametrize("spread, most_met", [(0, 0.8), (3, 0.3)])
def test_recall_is_high_with_and_without_clusters(spark, spread, most_met):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 24))
    centroids = spread * rng.normal(size=(23, 24))
    points = noise + centroids[np.arange(3000) % 23]
    vectors = dict(enumerate((points * rng.uniform(0.7, 1.4, (3000, 1))).tolist()))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, sample_rows=1000)
    depth = calibrate_depth(index, queries_df, 20, sample_queries=50)
    assert index.cell_sizes.sum() == 3000 and depth < most_met * 3000

    neighbors_df = search(index, queries_df, 20, depth)
    scores = {(row.query_id, row.vec_id): row.score for row in neighbors_df.collect()}
    ground_truth = {
        (row[0], row[2]): row[3]
        for row in brute_force_knn(vectors, range(0, 3000, 20), 20)
    }
    hits = scores.keys() & ground_truth.keys()
    assert len(scores) == len(ground_truth) and len(hits) >= 0.93 * len(ground_truth)
    assert all(
        scores[pair] == pytest.approx(ground_truth[pair], rel=1e-13) for pair in hits
    )
    assert measure_recall(index, queries_df, neighbors_df, 20) == pytest.approx(
        len(hits) / len(ground_truth)
    )


def test_exhaustive_search_is_exact_across_shards_with_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(600, 7))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbors_df = search(
        build_index(vectors_df),
        queries_df,
        5,
        depth=600,
        shard_rows=64,
        block_queries=8,
    )
    expected = brute_force_knn(vectors, range(0, 600, 20), 5)
    np.testing.assert_allclose(sorted(neighbors_df.collect()), expected, rtol=1e-13)


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_vectors)],
    )
    neighbors_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -3.0),
    ]


def test_empty_index_returns_no_rows_with_or_without_queries(spark):
    empty_df = table(spark, [])
    single_query_df = table(spark, [(0, [1.0])])
    index = build_index(empty_df)
    assert (
        search(index, single_query_df).collect()
        == search(index, empty_df).collect()
        == []
    )
