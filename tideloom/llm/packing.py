"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import struct
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideloom.llm.bpe import BytePairCodec
from tideloom.llm.frames import (
    arrow_schema,
    other_columns,
    broadcast_per_worker,
    salt_column,
    stage,
    unique_column_name,
    sanitised_text_col,
    with_arrow_columns,
)
from tideloom.llm.packing_plan import PackingPattern, plan_sequences

_PIECE_FIELDS = ("piece int", "start long", "length long", "tokens binary")
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split it into chunks of ``capacity`` tokens; the first may be shorter.

    Returns ``key_col``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``tokens`` (little-endian 32-bit
    ids). A null or empty text yields one chunk containing only the end token. Rows with null or duplicate keys are
    chunked like any other.
    """
    get_codec = broadcast_per_worker(docs.sparkSession, codec)
    end_token = struct.pack("<I", end_id)
    chunks_col = unique_column_name(docs, "pieces")

    def chunk_tokens(token_ids: pa.ListScalar) -> list[tuple]:
        tokens = token_ids.values.to_numpy().tobytes() + end_token
        num_tokens = len(tokens) // 4
        ends = range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)
        bounds = zip([0, *ends], ends)
        return [
            (idx, start, end - start, tokens[4 * start : 4 * end])
            for idx, (start, end) in enumerate(bounds)
        ]

    def chunk_batch(texts: pa.Array) -> dict:
        return {
            chunks_col: [
                chunk_tokens(token_ids)
                for token_ids in get_codec().encode(texts.to_pylist())
            ]
        }

    schema = f"{chunks_col} array<struct<{', '.join(_PIECE_FIELDS)}>>"
    return with_arrow_columns(
        docs, schema, chunk_batch, sanitised_text_col(text_col)
    ).select(key_col, F.inline(chunks_col))


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict]:
    """Yield the chunk rank range, first sequence and starting offset for each pattern and chunk length."""
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rank_range = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + per_sequence * num_sequences,
            }
            yield rank_range | {
                "length": length,
                "each": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Ranking is sharded across tasks to avoid skew on common lengths."""
    preceding_shards = (
        Window.partitionBy("length")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_counts = chunks.groupBy("length", "shard").count()
    shard_offsets = shard_counts.select(
        "length",
        "shard",
        F.coalesce(F.sum("count").over(preceding_shards), F.lit(0)).alias("base"),
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    return chunks.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("base") + rank_in_shard - 1
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. Raise ValueError unless every ``length`` is 1 to ``capacity``.

    The length histogram, at most ``capacity`` entries, is collected and planned on the driver (see ``packing_plan``),
    so the whole corpus is one bin packing problem. Each planning step nearly exhausts a length or a group of
    sequences, so the capacity also bounds the plan size. Chunks of equal length are assigned in row hash order, which
    makes the result independent of partitioning. Duplicate rows each get their own slot.
    """
    row = F.struct(*other_columns(chunks, ["sequence_id", "offset"]))
    keyed = stage(
        chunks.select(row.alias("row"), F.col("length").cast("long").alias("length")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pa.Table.from_pylist(
        list(_iter_slots(plan_sequences(length_counts, capacity))),
        arrow_schema(_SLOT_SCHEMA),
    )

    ranked = _rank_within_length(
        keyed.withColumns(
            {"draw": F.xxhash64("row"), "shard": salt_column(keyed, "row")}
        )
    )
    with_slots = ranked.join(
        F.broadcast(chunks.sparkSession.createDataFrame(slots)), "length"
    )
    return with_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens`` and the ``piece_lengths`` needed to build an attention mask."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    tokens = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        tokens.alias("tokens"),
        F.col("pieces.length").alias("piece_lengths"),
    )
