"""Deduplicate substrings across a corpus by compacting its De Bruijn graph.

Each k-word window is an edge from the node for its (k - 1)-word prefix to the node for its (k - 1)-word suffix, so
a text is a walk through the graph.

1. Count short fingerprints of all edges, and reduce each text to its walks along repeated edges.
2. Find the junctions: nodes where a walk starts or ends, or that walks enter or leave by different edges. Join the
   junctions back to the walks to split them into nonbranching paths. Each edge belongs to exactly one such path,
   and any walk that contains the edge contains the whole path.
3. Reconstruct each path's text from its source position, and keep the earliest position for each distinct text.
   This compares the actual words, so an edge with only a fingerprint collision becomes its own first occurrence.
4. Remove every window of a walk that is not a first occurrence from its text.

Texts and walks are hash-partitioned into blocks of bounded size, and each block emits a given edge, node or path
only once. This avoids hot keys, even for a passage that appears in a third of all texts.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.llm.frames import (
    quoted_col,
    stage,
    unique_column_name,
    use_small_batches,
    sanitised_text_col,
    with_arrow_columns,
)
from tideloom.llm.words import (
    Words,
    is_in,
    coverage_mask,
    distinct,
    find_duplicates,
    run_starts,
    splitmix64,
)
from tideloom.session import parallelism

_BLOCKS_PER_TASK = 32
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_FINGERPRINT_SCHEMA = "bucket long, block long, prints binary"
_SPAN_SCHEMA = "source string, start long, edges long, words binary"
_DEDUP_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"


def _document_sort_key(key: str, text: str) -> Column:
    """Build a string identifier that sorts documents by id (nulls last), then by text hash."""
    unsigned_hex = F.hex(quoted_col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63))))
    return F.concat(
        F.coalesce(F.lpad(unsigned_hex, 16, "0"), F.lit("~")),
        F.hex(F.xxhash64(sanitised_text_col(text))),
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["source"].unique(), batch["source"]))


def _split_words(table: pa.Table, column: str) -> Words:
    return Words.of(table[column].combine_chunks().cast(pa.string()))


def _edges(
    words: Words, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's document index, start word offset and id (a bucket id followed by a 32-bit fingerprint)."""
    doc_indices, starts, hashes = words.windows(width, words.hashes())
    return doc_indices, starts, hashes % np.uint64(n_buckets << 32)


def _pack_fingerprints(
    bucket_ids: np.ndarray,
    block_ids: np.ndarray,
    prints: np.ndarray,
    group_starts: np.ndarray,
) -> pa.Table:
    """Split the fingerprints at ``group_starts`` and pack each group into one row, using four bytes per edge."""
    packed = [
        part.tobytes() for part in np.split(prints.astype("<u4"), group_starts)[1:]
    ]
    key_columns = {
        "bucket": bucket_ids.astype(np.int64),
        "block": block_ids.astype(np.int64),
    }
    return pa.table(key_columns | {"prints": pa.array(packed, pa.binary())})


def _unpack_fingerprints(
    table: pa.Table, key_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the rows into parallel arrays of ``key_col`` values and fingerprints."""
    fingerprints = np.frombuffer(b"".join(table["prints"].to_pylist()), "<u4")
    return (
        np.repeat(
            table[key_col].to_numpy(), pc.binary_length(table["prints"]).to_numpy() // 4
        ),
        fingerprints,
    )


def _distinct_edges(texts: pa.Table, width: int, n_buckets: int) -> pa.Table:
    edge_ids = distinct(_edges(_split_words(texts, "text"), width, n_buckets)[2])
    group_starts = np.flatnonzero(run_starts(edge_ids >> 32))
    return _pack_fingerprints(
        edge_ids[group_starts] >> 32,
        np.full(len(group_starts), texts["block"][0].as_py()),
        edge_ids,
        group_starts,
    )


def _shared_edges(bucket: pa.Table) -> pa.Table:
    """Return each block's edges in this bucket that also occur in another block."""
    block_ids, fingerprints = _unpack_fingerprints(bucket, "block")
    is_shared = is_in(fingerprints, find_duplicates(fingerprints))
    group_starts = np.flatnonzero(run_starts(block_ids[is_shared]))
    return _pack_fingerprints(
        np.full(len(group_starts), bucket["bucket"][0].as_py()),
        block_ids[is_shared][group_starts],
        fingerprints[is_shared],
        group_starts,
    )


def _build_block_walks(
    texts: pa.Table, shared_edges: pa.Table, width: int, n_buckets: int
) -> pa.Table:
    words = _split_words(texts, "text")
    doc_indices, starts, edge_ids = _edges(words, width, n_buckets)
    shared_buckets, fingerprints = _unpack_fingerprints(shared_edges, "bucket")
    is_repeated = is_in(
        edge_ids,
        np.concatenate(
            [
                find_duplicates(edge_ids),
                shared_buckets.astype(np.uint64) << 32 | fingerprints,
            ]
        ),
    )
    doc_indices = doc_indices[is_repeated]
    starts = starts[is_repeated]
    group_starts = np.flatnonzero(run_starts(starts - np.arange(len(starts))))
    doc_indices, starts, edge_counts = (
        doc_indices[group_starts],
        starts[group_starts],
        np.diff(group_starts, append=len(starts)),
    )
    walk_texts = pa.array(
        list(words.spell(starts, starts + edge_counts + width - 1)), pa.binary()
    )
    positions = {
        "source": texts["source"].take(doc_indices),
        "start": starts - words.offsets[doc_indices],
    }
    return pa.table(positions | {"edges": edge_counts, "words": walk_texts})


def _partition_into_blocks(df: DataFrame, n_blocks: int, *key_cols: str) -> DataFrame:
    with_block_id = df.withColumn(
        "block", F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks))
    )
    return with_block_id.repartition(
        max(parallelism(df.sparkSession), n_blocks // _BLOCKS_PER_TASK), "block"
    )


def _block_count(df: DataFrame, column: str, block_bytes: int) -> int:
    total_bytes = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(2 * parallelism(df.sparkSession), total_bytes // block_bytes + 1)


def repeated_walks(texts: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return the maximal spans of each (``source``, ``text``) in which every edge fingerprint occurs at least twice."""
    n_blocks = _block_count(texts, "text", block_bytes)
    blocks = _partition_into_blocks(
        texts.mapInArrow(_deduplicate_batches, texts.schema), n_blocks, "source"
    ).groupBy("block")
    edges = blocks.applyInArrow(
        lambda table: _distinct_edges(table, width, n_blocks), _FINGERPRINT_SCHEMA
    )
    shared_edges = edges.groupBy("bucket").applyInArrow(
        _shared_edges, _FINGERPRINT_SCHEMA
    )
    return blocks.cogroup(shared_edges.groupBy("block")).applyInArrow(
        lambda table, prints: _build_block_walks(table, prints, width, n_blocks),
        _SPAN_SCHEMA,
    )


def _build_block_nodes(walks: pa.Table, width: int) -> pa.Table:
    """Return each node in a block with its ``passage``: a hash of its incoming and outgoing edges, or 0 at a junction."""
    words = _split_words(walks, "words")
    hashes = words.hashes()
    walk_indices, starts, nodes = words.windows(width - 1, hashes)
    is_interior = (starts > words.offsets[walk_indices]) & (
        starts + width - 1 < words.offsets[walk_indices + 1]
    )
    edge_pair_hashes = np.zeros(len(nodes), np.uint64)
    edge_pair_hashes[is_interior] = (
        splitmix64(hashes[starts[is_interior] - 1])
        + hashes[starts[is_interior] + width - 1]
    )
    order = np.argsort(nodes)
    nodes = nodes[order].view(np.int64)
    edge_pair_hashes = edge_pair_hashes[order].view(np.int64)
    group_starts = np.flatnonzero(run_starts(nodes))
    is_nonbranching = np.minimum.reduceat(
        edge_pair_hashes, group_starts
    ) == np.maximum.reduceat(edge_pair_hashes, group_starts)
    block_ids = np.full(len(group_starts), walks["block"][0].as_py())
    return pa.table(
        {
            "node": nodes[group_starts],
            "passage": edge_pair_hashes[group_starts] * is_nonbranching,
            "block": block_ids,
        }
    )


def _build_block_paths(walks: pa.Table, junctions: pa.Table, width: int) -> pa.Table:
    """Split a block's walks at the junctions, and keep the earliest position of each distinct path."""
    walks = walks.sort_by([("source", "ascending"), ("start", "ascending")])
    words = _split_words(walks, "words")
    walk_indices, starts, nodes = words.windows(width - 1, words.hashes())
    is_junction = is_in(nodes.view(np.int64), junctions["node"].to_numpy())
    walk_indices = walk_indices[is_junction]
    starts = starts[is_junction]
    is_same_walk = walk_indices[:-1] == walk_indices[1:]
    walk_indices, starts, edge_counts = (
        walk_indices[:-1][is_same_walk],
        starts[:-1][is_same_walk],
        np.diff(starts)[is_same_walk],
    )
    first_index_by_text: dict[bytes, int] = {}
    for index, path_text in enumerate(
        words.spell(starts, starts + edge_counts + width - 1)
    ):
        first_index_by_text.setdefault(path_text, index)
    first_indices = np.fromiter(
        first_index_by_text.values(), np.int64, len(first_index_by_text)
    )
    walk_indices = walk_indices[first_indices]
    start = (
        walks["start"].to_numpy()[walk_indices]
        + starts[first_indices]
        - words.offsets[walk_indices]
    )
    positions = {"source": walks["source"].take(walk_indices), "start": start}
    return pa.table(
        positions
        | {
            "edges": edge_counts[first_indices],
            "words": pa.array(list(first_index_by_text), pa.binary()),
        }
    )


def _get_earliest_spans(spans: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("source", "start", "edges")).alias("first")
    return spans.groupBy("words").agg(first_occurrence).select("first.*", "words")


def compact_paths(walks: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return the nonbranching paths of the graph formed by the walks, each with its words and earliest position."""
    distinct_walks = stage(_get_earliest_spans(walks), "distinct-walks")
    blocks = _partition_into_blocks(
        distinct_walks,
        _block_count(distinct_walks, "words", block_bytes),
        "source",
        "start",
    ).groupBy("block")
    block_nodes = blocks.applyInArrow(
        lambda table: _build_block_nodes(table, width),
        "node long, passage long, block long",
    )
    block_nodes = stage(block_nodes, "graph-nodes")
    nodes = block_nodes.groupBy("node").agg(
        F.min("passage").alias("least"), F.max("passage").alias("most")
    )
    junctions = (
        nodes.filter("least != most OR least = 0").select("node").hint("shuffle_hash")
    )
    junctions_by_block = (
        block_nodes.select("node", "block")
        .join(junctions, "node", "semi")
        .groupBy("block")
    )
    paths = blocks.cogroup(junctions_by_block).applyInArrow(
        lambda table, block_junctions: _build_block_paths(
            table, block_junctions, width
        ),
        _SPAN_SCHEMA,
    )
    return _get_earliest_spans(paths)


def _remove_duplicate_spans(
    text: str, marks: list[dict], width: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove windows on a repeated walk that are not first occurrences, along with their trailing whitespace."""
    word_offsets = [word.start() for word in _WORD_PATTERN.finditer(text)]

    def build_window_mask(first: bool) -> np.ndarray:
        ranges = np.array(
            [(span["start"], span["end"]) for span in marks if span["first"] == first],
            np.int64,
        )
        return coverage_mask(len(word_offsets), *ranges.reshape(-1, 2).T)

    starts = np.flatnonzero(
        build_window_mask(first=False) & ~build_window_mask(first=True)
    )
    is_removed = coverage_mask(len(word_offsets), starts, starts + width)
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    word_offsets.append(len(text))
    slice_offsets = [0, *(word_offsets[boundary] for boundary in boundaries), len(text)]
    kept_text = "".join(
        text[start:end] for start, end in zip(slice_offsets[::2], slice_offsets[1::2])
    )
    return kept_text.rstrip(" \t\n\v\f\r") if is_removed[-1] else kept_text, list(
        zip(boundaries[::2], boundaries[1::2])
    )


def _deduplicate_batch(texts: pa.Array, marks: pa.Array, width: int) -> dict:
    rows = zip(texts.to_pylist(), marks.to_pylist())
    deduplicated = [
        _remove_duplicate_spans(text, ranges, width) if ranges else (text, [])
        for text, ranges in rows
    ]
    return {
        "kept_text": [text for text, _ in deduplicated],
        "n_words": Words.of(texts).counts,
        "n_removed": [
            sum(end - start for start, end in spans) for _, spans in deduplicated
        ],
        "removed_spans": [spans for _, spans in deduplicated],
    }


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 20,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that has an earlier occurrence in the corpus.

    Occurrences are ordered by integer ``key``, then by start position in the document. Adds ``kept_text``,
    ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word indices) to every row. Whitespace
    between retained words is preserved, and texts shorter than one window are unchanged.

    Rows with the same key and text count as one document and get the same result. Different texts with the same
    key are ordered by hash, and null keys sort last. ``block_bytes`` is the approximate amount of text a task holds
    in memory at once; it does not affect the result.
    """
    if width < 2:
        raise ValueError("a window needs at least two words")
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        _document_sort_key(key, text).alias("source"),
        sanitised_text_col(text).alias("text"),
    )
    walks = stage(repeated_walks(texts, width, block_bytes), "repeated-walks")
    paths = compact_paths(walks, width, block_bytes)

    spans = walks.withColumn("first", F.lit(False)).unionByName(
        paths.withColumn("first", F.lit(True))
    )
    span_struct = F.struct(
        "start", (F.col("start") + F.col("edges")).alias("end"), "first"
    )
    source_col = unique_column_name(docs, "marked_source")
    spans_col = unique_column_name(docs, "marks")
    spans_by_doc = stage(
        spans.groupBy(F.col("source").alias(source_col)).agg(
            F.collect_set(span_struct).alias(spans_col)
        ),
        "marks",
    )
    joined = docs.join(
        spans_by_doc.hint("shuffle_hash"),
        _document_sort_key(key, text) == F.col(source_col),
        "left",
    )
    deduplicated = with_arrow_columns(
        joined,
        _DEDUP_RESULT_SCHEMA,
        partial(_deduplicate_batch, width=width),
        sanitised_text_col(text),
        F.col(spans_col),
    )
    return deduplicated.drop(source_col, spans_col)
