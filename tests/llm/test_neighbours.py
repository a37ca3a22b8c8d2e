import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted, table
from tideloom.llm import neighbours, queries
from tideloom.llm.kmeans_tree import KMeansTree


def make_valid_vectors_df(spark, rows):
    embeddings_df = table(spark, "vec_id long, embedding array<double>", rows)
    return neighbours.select_valid_vectors(
        embeddings_df.withColumns({"id": F.lit("mine"), "leaf": F.lit(0)})
    )


def check_and_compute_recall(results_df, points, k):
    """Validate ranks and scores, and return recall@k, counting ties with the true k-th neighbour as hits."""
    rows, hits = sorted(results_df.collect()), []
    for query_id in range(0, len(points), 20):
        scores = points @ points[query_id]
        matches = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in matches] == list(
            range(1, k + 1)
        ) and query_id not in [row.vec_id for row in matches]
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose(
            [row.score for row in matches],
            scores[[row.vec_id for row in matches]],
            atol=1e-9,
        )
        hits += [
            row.score >= np.sort(np.delete(scores, query_id))[-k] - 1e-9
            for row in matches
        ]
    return np.mean(hits)


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    points *= rng.uniform(0.5, 2, size=(4000, 1))
    vectors_df = make_valid_vectors_df(spark, list(enumerate(points.tolist())))
    index = neighbours.build_index(vectors_df, sample_rows=2000, shard_rows=150)
    queries_df = vectors_df.filter("id % 20 = 0")
    assert index.rows.count() == 4000
    assert (
        check_and_compute_recall(neighbours.search(index, queries_df, 10), points, 10)
        >= 0.93
    )
    low_recall_probes, high_recall_probes = (
        neighbours.calibrate_probe_count(index, queries_df, 10, recall)
        for recall in (0.5, 0.95)
    )
    assert (
        low_recall_probes
        < high_recall_probes
        < np.count_nonzero(np.diff(index.bounds)) / 4
    )


def test_skewed_vectors_are_spread_across_shards_and_ties_break_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = 10.1
    vectors_df = make_valid_vectors_df(spark, list(enumerate(points.tolist())))
    index = neighbours.build_index(vectors_df, shard_rows=20)
    assert (
        max(row["count"] for row in index.rows.groupBy("shard").count().collect()) < 50
    )
    results_df = neighbours.search(index, vectors_df.filter("id % 20 = 0"), 5)
    assert check_and_compute_recall(results_df, points, 5) >= 0.9
    assert [
        row["vec_id"]
        for row in collect_sorted(results_df.filter("query_id = 60"), "rank")
    ] == [0, 3, 6, 9, 12]


def test_search_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_valid_vectors_df(
        spark, rows + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    )
    index = neighbours.build_index(vectors_df)
    results_df = neighbours.search(index, vectors_df.filter("id % 20 = 0"), 20)
    assert sorted(map(tuple, results_df.collect())) == [(0, 1, 2, 2.0), (0, 2, 1, -1.0)]
    empty_vectors_df = make_valid_vectors_df(spark, [])
    for search_index, queries_df in (
        (index, empty_vectors_df),
        (neighbours.build_index(empty_vectors_df), vectors_df),
    ):
        empty_results_df = neighbours.search(search_index, queries_df, 20)
        assert (
            empty_results_df.dtypes == results_df.dtypes
            and empty_results_df.collect() == []
        )


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(2).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_points=5)
    assert sorted(tree.best_bins(points[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]


def test_query_meets_recall_target(spark, sample_dir):
    rows = collect_sorted(queries.read_input(spark, sample_dir, "embeddings"), "vec_id")
    points = np.array([row["embedding"] for row in rows])
    assert (
        check_and_compute_recall(
            queries.nearest_neighbours(spark, sample_dir), points, 20
        )
        >= 0.95
    )
