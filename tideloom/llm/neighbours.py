"""Approximate maximum inner product search over a k-means tree, with the probe count calibrated to a target recall.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. Leaves are stored in shards of
bounded size, so a large leaf spans several shards. A query is routed only to the shards of the leaves it probes.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideloom.llm.frames import (
    arrow_schema,
    bounded_sample,
    quoted_col,
    broadcast_per_worker,
    stage,
    with_arrow_columns,
)
from tideloom.llm.kmeans_tree import KMeansTree
from tideloom.llm.words import counts_to_offsets, offsets_to_segment_ids, run_starts
from tideloom.session import parallelism
from tideloom.sources.tables import empty_table

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_PROBE_SCHEMA = "id long, vector array<double>, shard long, leaves array<int>"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index with ``rows`` of (id, vector, leaf, shard). Leaf n spans offsets ``bounds[n]`` to ``bounds[n + 1]``."""

    tree: KMeansTree
    rows: DataFrame
    bounds: np.ndarray
    shard_rows: int


def select_valid_vectors(
    df: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the searchable (``id``, ``vector``) rows, with vectors cast to double precision.

    Drops rows with a null id and vectors that are null, zero, or contain a null or non-finite component. Duplicate
    ids are resolved by keeping the lexicographically largest vector.
    """
    vectors = df.select(
        quoted_col(key_col).cast("long").alias("id"),
        quoted_col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    valid = vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return stage(valid.groupBy("id").agg(F.max("vector").alias("vector")), "vectors")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching_factor: int = 32,
    leaf_size: int = 12,
    shard_rows: int = 8192,
) -> VectorIndex | None:
    """Fit the tree on at most ``sample_rows`` valid vectors and index the full input. Return None if it is empty.

    The sample size bounds the tree, which is broadcast. Only vectors of the most common dimension are indexed.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    if not (most_common := dim_counts.orderBy(F.desc("count"), "length").first()):
        return None
    vectors = vectors.filter(F.size("vector") == most_common["length"])
    sample = bounded_sample(vectors, sample_rows, "id").toArrow()
    tree = KMeansTree.fit(_to_matrix(sample["vector"]), branching_factor, leaf_size)
    get_tree = broadcast_per_worker(vectors.sparkSession, tree)
    indexed = with_arrow_columns(
        vectors,
        "leaf int",
        lambda batch: {"leaf": get_tree().leaves_of(_to_matrix(batch))},
        F.col("vector"),
    )
    indexed = stage(indexed, "vector-index")

    leaf_counts = dict(indexed.groupBy("leaf").count().collect())
    bounds = counts_to_offsets(
        [leaf_counts.get(node, 0) for node in range(len(tree.children))]
    )
    leaf_ranges = pa.table(
        {
            "leaf": np.arange(len(bounds) - 1, dtype=np.int32),
            "start": bounds[:-1],
            "end": bounds[1:],
        }
    )
    with_ranges = indexed.join(
        F.broadcast(vectors.sparkSession.createDataFrame(leaf_ranges)), "leaf"
    )
    shard = F.expr(
        f"(start + pmod(xxhash64(id, leaf), end - start)) DIV {shard_rows}"
    ).alias("shard")
    return VectorIndex(
        tree, with_ranges.select("id", "vector", "leaf", shard), bounds, shard_rows
    )


def _rerank_matches(
    queries: pa.Table, candidates: pa.Table, approx_scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, given a score matrix with negative infinity for unprobed rows.

    Floating-point rounding in a matrix product depends on a row's position. Candidates above or within a tolerance
    of the k-th best score are therefore rescored one dimension at a time, so that identical vectors tie exactly.
    """
    query_matrix = _to_matrix(queries["vector"])
    index_matrix = _to_matrix(candidates["vector"])
    ids = candidates["id"].to_numpy()
    approx_scores[queries["id"].to_numpy()[:, None] == ids] = -np.inf
    effective_k = min(k, len(ids))
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(index_matrix, axis=1).max()
    )
    cutoff = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, row_idx = np.nonzero(
        ~(approx_scores < cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(row_idx))
    for query_values, index_values in zip(query_matrix.T, index_matrix.T):
        scores += query_values[query_idx] * index_values[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    matches = {
        "query_id": queries["id"].take(query_idx[top_k]),
        "vec_id": ids[row_idx[top_k]],
    }
    return pa.table(
        matches
        | {"leaf": candidates["leaf"].take(row_idx[top_k]), "score": scores[top_k]}
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Spark also applies this limit within each task before the shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )


def _exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> pa.Table:
    """Compute the exact neighbours of a bounded set of queries in one full scan of the index."""
    get_queries = broadcast_per_worker(index.rows.sparkSession, queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            approx_scores = (
                _to_matrix(get_queries()["vector"]) @ _to_matrix(batch["vector"]).T
            )
            yield from _rerank_matches(
                get_queries(), pa.table(batch), approx_scores, k
            ).to_batches()

    return _top_k_per_query(
        index.rows.select("id", "vector", "leaf").mapInArrow(
            score_batches, _MATCH_SCHEMA
        ),
        k,
    ).toArrow()


def calibrate_probe_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_rows: int = 400,
) -> int:
    """Increase the number of probed leaves until mean recall minus two standard errors reaches ``target_recall``.

    Recall is measured for at most ``sample_rows`` of the queries, against brute force over every indexed row.
    """
    sample = bounded_sample(queries, sample_rows, "id").toArrow()
    if not len(sample) or not len(ground_truth := _exact_neighbours(index, sample, k)):
        return 1
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    required_probes = []
    for query_id, vector in zip(sample["id"].to_numpy(), _to_matrix(sample["vector"])):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(index.tree.best_bins(vector), start=1)
        }
        required_probes.append(
            np.array([leaf_ranks[leaf] for leaf in leaves[query_ids == query_id]])
        )
    num_probes = 1
    while True:
        recalls = np.array(
            [(ranks <= num_probes).mean() for ranks in required_probes if len(ranks)]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            logger.info(
                "Visiting %d leaves gives a recall of %.3f on %d queries",
                num_probes,
                recalls.mean(),
                len(recalls),
            )
            return num_probes
        num_probes = math.ceil(num_probes * 1.05)


def _build_probes(index: VectorIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Return one row per query and shard, listing the leaves to probe in that shard."""
    first_shards = index.bounds[:-1] // index.shard_rows
    last_shards = (index.bounds[1:] - 1) // index.shard_rows
    get_routing = broadcast_per_worker(
        queries.sparkSession,
        (index.tree, list(map(range, first_shards, last_shards + 1))),
    )
    schema = arrow_schema(_PROBE_SCHEMA)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, shards_by_leaf = get_routing()
        for query in (query for batch in batches for query in batch.to_pylist()):
            leaves_by_shard = defaultdict(list)
            for leaf in islice(tree.best_bins(np.array(query["vector"])), num_probes):
                for shard in shards_by_leaf[leaf]:
                    leaves_by_shard[shard].append(leaf)
            probes = [
                query | {"shard": shard, "leaves": leaves}
                for shard, leaves in leaves_by_shard.items()
            ]
            yield pa.RecordBatch.from_pylist(probes, schema)

    return queries.repartition(parallelism(queries.sparkSession), "id").mapInArrow(
        route_queries, _PROBE_SCHEMA
    )


def _search_shard(probes: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.Table]:
    """Score each leaf of a shard against the queries that probe it, and yield the top ``k`` matches per query."""
    if not len(shard):
        return
    shard = shard.sort_by("leaf")
    index_matrix = _to_matrix(shard["vector"])
    leaves = shard["leaf"].to_numpy()
    starts = np.flatnonzero(run_starts(leaves))
    for batch_start in range(0, len(probes), _QUERY_BATCH_SIZE):
        queries = probes.slice(batch_start, _QUERY_BATCH_SIZE)
        query_matrix = _to_matrix(queries["vector"])
        leaf_lists = queries["leaves"].combine_chunks()
        query_idx = offsets_to_segment_ids(
            counts_to_offsets(leaf_lists.value_lengths().to_numpy())
        )
        probed_leaves = leaf_lists.flatten().to_numpy()
        approx_scores = np.full((len(queries), len(shard)), -np.inf)
        for start, end in zip(starts, [*starts[1:], len(shard)]):
            leaf_query_idx = query_idx[probed_leaves == leaves[start]]
            approx_scores[leaf_query_idx, start:end] = (
                query_matrix[leaf_query_idx] @ index_matrix[start:end].T
            )
        yield _rerank_matches(queries, shard, approx_scores, k)


def search(
    index: VectorIndex | None, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Return the approximate top ``k`` neighbours per valid query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product, with ties broken by the smaller id. A query never matches the row with its
    own id, and queries whose dimension differs from the index return no results. Enough leaves are always probed for
    ``k`` results, so fewer are returned only if the index has too few rows.
    """
    spark = queries.sparkSession
    if index is None:
        return empty_table(spark, "query_id long, rank int, vec_id long, score double")
    queries = queries.select("id", "vector").filter(
        F.size("vector") == index.tree.centres.shape[1]
    )
    leaf_sizes = np.diff(index.bounds)[
        [not children for children in index.tree.children]
    ]
    min_probes = int(np.searchsorted(np.sort(leaf_sizes).cumsum(), k + 1)) + 1
    probes = _build_probes(
        index,
        queries,
        max(min_probes, calibrate_probe_count(index, queries, k, target_recall)),
    )

    # Replicate hot shards and spread their queries across the replicas to limit skew.
    probes = stage(probes, "probes")
    replica_counts = stage(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / index.shard_rows).alias("copies")
        ),
        "shard-copies",
    )
    salt_expr = "pmod(hash(id), copies) AS copy"
    replicate_expr = "explode(sequence(0, copies - 1)) AS copy"
    salted_probes = probes.join(replica_counts, "shard").selectExpr(
        "shard", salt_expr, "id", "vector", "leaves"
    )
    replicas = index.rows.join(replica_counts, "shard").selectExpr(
        "shard", replicate_expr, "id", "vector", "leaf"
    )
    empty_matches = arrow_schema(_MATCH_SCHEMA).empty_table()
    left, right = (
        side.repartition(parallelism(spark), "shard", "copy").groupBy("shard", "copy")
        for side in (salted_probes, replicas)
    )
    matches = left.cogroup(right).applyInArrow(
        lambda shard_probes, shard: pa.concat_tables(
            [empty_matches, *_search_shard(shard_probes, shard, k)]
        ),
        _MATCH_SCHEMA,
    )
    return _top_k_per_query(matches, k).select("query_id", "rank", "vec_id", "score")
