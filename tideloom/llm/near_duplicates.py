"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

1. Texts with identical shingle sets are linked to their smallest id, and only that representative is processed further.
2. Each LSH bucket with two or more texts picks the member with the most bucket collisions as its pivot. Buckets with
   the same pivot form a candidate group, so a text is shuffled once per pivot rather than once per band or pair.
3. Each candidate group is partitioned into tiles of bounded size, with the pivot replicated to every tile. A task
   links the near-duplicates in its tile and returns a spanning forest instead of all matching pairs.
4. In groups with multiple tiles, texts not connected to the pivot (``stray``) are compared with all other members,
   tile by tile. This ensures that any two texts in a bucket are either compared or already connected.

The cost is therefore linear in the size of a near-duplicate cluster. The last step is superlinear only when many
texts share buckets without being near-duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.llm.components import connected_components
from tideloom.llm.frames import (
    quoted_col,
    salt_column,
    salted_aggregates,
    stage,
    unique_column_name,
    sanitised_text_col,
    with_arrow_columns,
    with_group_aggregates,
)
from tideloom.llm.odd_sketches import MinHash
from tideloom.llm.words import is_in, find_duplicates
from tideloom.session import parallelism

_SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"
_TILE_MEMBERS, _TILE_BYTES = 2000, 4 << 20


def _sketch_batch(texts: pa.Array, minhash: MinHash) -> dict:
    shingle_sets = minhash.shingle_sets(texts)
    signatures = minhash.signatures(shingle_sets)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "bands": list(minhash.band_keys(signatures)),
        "sketch": [sketch.tobytes() for sketch in minhash.sketches(signatures)],
    }


def _shared_shingle_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set, marking its shingles that also occur in another set."""
    shingles = np.concatenate(shingle_sets)
    shared_shingles = find_duplicates(shingles)
    is_shared = is_in(shingles, shared_shingles)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[is_shared]
    positions = np.searchsorted(shared_shingles, shingles[is_shared])
    bitmaps = np.zeros((len(shingle_sets), len(shared_shingles) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + positions // 64,
        np.uint64(1) << (positions % 64).astype(np.uint64),
    )
    return bitmaps


def _link_tile(tile: pa.Table, minhash: MinHash, min_estimate: float) -> pa.Table:
    """Compare each row flagged ``asks`` with rows of a different ``root``, and merge the roots of near-duplicates."""
    shingle_sets = minhash.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = _shared_shingle_bitmaps(shingle_sets)
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    roots = tile["root"].to_numpy().copy()
    is_pending = np.ones(len(tile), bool)
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[row]))
        if not len(candidates):
            continue
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1
        )
        candidates = candidates[minhash.estimate(hamming_distances) >= min_estimate]
        intersection_sizes = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            minhash.reaches_threshold(
                intersection_sizes, sizes[candidates] + sizes[row]
            )
        ]
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    connected_to_pivot = np.isin(
        roots, roots[tile["id"].to_numpy() == tile["pivot"].to_numpy()]
    )
    return pa.table(
        {name: tile[name] for name in ("pivot", "id", "tiles")}
        | {"root": roots, "stray": ~connected_to_pivot}
    )


def _link_tiles(members: DataFrame, minhash: MinHash, *tile_cols: str) -> DataFrame:
    min_estimate = minhash.least_estimate()
    tile_rows = members.select(
        "pivot", *tile_cols, "tiles", "id", "root", "asks", "sketch", "text"
    )
    tiles = tile_rows.repartition(
        parallelism(members.sparkSession), "pivot", *tile_cols
    ).groupBy("pivot", *tile_cols)
    schema = "pivot long, id long, tiles long, root long, stray boolean"
    return stage(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, minhash, min_estimate), schema
        ),
        "tile-links",
    )


def _candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return the distinct (``pivot``, ``id``) pairs of all LSH buckets that contain more than one text."""
    entries = representatives.select(
        "id",
        F.explode("bands").alias("bucket"),
        salt_column(representatives, "id").alias("salt"),
    )
    bucket_sizes = salted_aggregates(entries, "bucket", size=(F.sum, F.lit(1))).filter(
        "size > 1"
    )
    collisions = stage(
        entries.join(bucket_sizes.hint("shuffle_hash"), ["bucket", "salt"]).drop(
            "salt"
        ),
        "shared-buckets",
    )
    collision_counts = collisions.groupBy("id").agg(F.sum("size").alias("mates"))
    ranked = with_group_aggregates(
        collisions.join(collision_counts, "id"),
        "bucket",
        "id",
        best=(F.min, F.struct(-F.col("mates"), "id")),
    )
    return ranked.select(F.col("best.id").alias("pivot"), "id").distinct()


def _assigned_tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "pivot"), F.col(tile_count_col))


def _all_tile_ids(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(tile_count_col) - 1)


def _find_near_duplicate_edges(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Return (``id``, ``root``) edges that connect all near-duplicates among the representatives."""
    groups = stage(_candidate_groups(representatives), "neighbourhoods")
    candidate_sketches = (
        representatives.join(groups, "id", "semi")
        .select("id", "text_hash", "sketch")
        .hint("shuffle_hash")
    )
    candidates = stage(
        texts.join(candidate_sketches, ["id", "text_hash"]).dropDuplicates(
            ["id", "text_hash"]
        ),
        "contenders",
    )
    weight = F.greatest(
        F.octet_length("text"), F.lit(tile_bytes // _TILE_MEMBERS)
    ).cast("long")
    weights = candidates.groupBy("id").agg(
        F.sum(F.least(weight, F.lit(tile_bytes))).alias("load")
    )

    with_totals = with_group_aggregates(
        groups.join(weights, "id"), "pivot", "id", total=(F.sum, F.col("load"))
    )
    members = with_totals.withColumn("tiles", F.ceil(F.col("total") / tile_bytes)).join(
        candidates, "id"
    )
    tile_ids = F.when(F.col("id") == F.col("pivot"), _all_tile_ids("tiles")).otherwise(
        F.array(_assigned_tile_id("tiles"))
    )
    tiled = members.select(
        "*",
        F.explode(tile_ids).alias("tile"),
        F.col("id").alias("root"),
        F.lit(True).alias("asks"),
    )
    intra_tile_edges = _link_tiles(tiled, minhash, "tile")

    split_group_edges = intra_tile_edges.filter("tiles > 1")
    if split_group_edges.filter("stray").isEmpty():
        return intra_tile_edges.select("id", "root")
    # Rows connected to the pivot belong to the same component, regardless of their tile.
    components = (
        split_group_edges.withColumn("root", F.expr("IF(stray, root, pivot)"))
        .distinct()
        .join(weights, "id")
    )
    unresolved_groups = with_group_aggregates(
        components, "pivot", "id", total=(F.sum, F.expr("IF(stray, load, 0)"))
    ).filter("total > 0")
    members = unresolved_groups.withColumn(
        "stray_tiles", F.ceil(F.col("total") / tile_bytes)
    ).join(candidates, "id")

    def make_tile_pair(unmatched_tile: Column, tile: Column, is_probe: bool) -> Column:
        return F.struct(
            unmatched_tile.alias("stray_tile"),
            tile.alias("tile"),
            F.lit(is_probe).alias("asks"),
        )

    target_pairs = F.transform(
        _all_tile_ids("stray_tiles"),
        lambda tile_id: make_tile_pair(tile_id, _assigned_tile_id("tiles"), False),
    )
    probe_pairs = F.transform(
        _all_tile_ids("tiles"),
        lambda tile_id: make_tile_pair(_assigned_tile_id("stray_tiles"), tile_id, True),
    )
    cross_tile_rows = members.select(
        "*",
        F.inline(
            F.when(F.col("stray"), F.concat(target_pairs, probe_pairs)).otherwise(
                target_pairs
            )
        ),
    )
    return intra_tile_edges.union(
        _link_tiles(cross_tile_rows, minhash, "stray_tile", "tile")
    ).select("id", "root")


def _with_components(
    docs: DataFrame, minhash: MinHash, key_col: str, text_col: str, tile_bytes: int
) -> DataFrame:
    """Return each row's ``id``, ``text_hash``, ``n_shingles`` and ``component`` (null for a component's smallest id)."""
    texts = docs.select(
        quoted_col(key_col).cast("long").alias("id"),
        sanitised_text_col(text_col).alias("text"),
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = with_arrow_columns(
        texts, _SKETCH_SCHEMA, partial(_sketch_batch, minhash=minhash), F.col("text")
    )
    sketches = stage(sketches.drop("text"), "sketches")

    valid = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = with_group_aggregates(
        valid.select("id", "digest"), "digest", "id", root=(F.min, F.col("id"))
    ).filter("id != root")
    exact_duplicates = stage(exact_duplicates, "exact-copies")
    representatives = valid.dropDuplicates(["id", "text_hash"]).join(
        exact_duplicates, ["id", "digest"], "anti"
    )
    representatives = stage(
        representatives.select("id", "text_hash", "bands", "sketch"), "leaders"
    )
    edges = exact_duplicates.select("id", "root").union(
        _find_near_duplicate_edges(texts, representatives, minhash, tile_bytes)
    )

    return sketches.join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    )


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two texts are linked if the Jaccard similarity of their shingle sets meets the threshold. A component is identified
    by its smallest key, and that document is kept. Texts without words are never linked. Rows that share a key count
    as one document, which can match on any of their texts. Rows with a null key are excluded from matching and kept,
    with a null component. ``tile_bytes`` is roughly how much text a task compares at a time; it does not affect the
    result.
    """
    grouped = _with_components(docs, minhash, key_col, text_col, tile_bytes)
    component_id = F.coalesce("component", "id").alias("component_id")
    return grouped.select(
        F.col("id").alias(key_col),
        "n_shingles",
        component_id,
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows that ``group_near_duplicates`` keeps, deduplicated by key and text.

    Rows are shuffled by key and text hash to avoid skew from null keys.
    """
    join_key_col = unique_column_name(docs, "identity")
    duplicates = _with_components(docs, minhash, key_col, text_col, _TILE_BYTES).filter(
        "component IS NOT NULL"
    )
    duplicates = stage(
        duplicates.select(F.struct("id", "text_hash").alias(join_key_col)).distinct(),
        "dropped-keys",
    )
    join_key = F.struct(
        quoted_col(key_col).cast("long").alias("id"),
        F.xxhash64(sanitised_text_col(text_col)).alias("text_hash"),
    )
    return (
        docs.withColumn(join_key_col, join_key)
        .join(duplicates, join_key_col, "anti")
        .dropDuplicates([join_key_col, text_col])
        .drop(join_key_col)
    )
