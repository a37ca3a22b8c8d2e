import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_text,
    table,
)
from tideloom.llm import packing, queries
from tideloom.llm.packing_plan import (
    PackingPattern,
    pack_exact_fit,
    pack_best_fit,
    plan_sequences,
)

LENGTH_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def assert_gapless(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity


@settings(deadline=None)
@given(LENGTH_COUNTS)
def test_plan_assigns_every_chunk_exactly_once(length_counts):
    plan = plan_sequences(length_counts, 40)
    assert all(sum(lengths) <= 40 and n_sequences > 0 for lengths, n_sequences in plan)
    assert (
        Counter(
            length for lengths, n_sequences in plan for length in lengths * n_sequences
        )
        == length_counts
    )


@settings(deadline=None)
@given(LENGTH_COUNTS)
def test_grouped_best_fit_matches_per_chunk_best_fit(length_counts):
    remaining_capacities = []
    for length in sorted(Counter(length_counts).elements(), reverse=True):
        if candidates := [
            capacity for capacity in remaining_capacities if capacity >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=40) - length)
    assert sorted(
        40 - sum(lengths)
        for lengths, count in pack_best_fit(length_counts, 40)
        for _ in range(count)
    ) == sorted(remaining_capacities)


def test_exact_fit_fills_best_fit_gaps_with_pairs_and_triples():
    length_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(pattern.sequences for pattern in pack_best_fit(length_counts, 100)) == 11
    patterns, residual = pack_exact_fit(length_counts, 100, combine_from=0)
    assert patterns == [
        PackingPattern((51, 26, 23), 6),
        PackingPattern((27, 23, 27, 23), 3),
    ]
    assert not residual


def test_plan_size_is_bounded_for_large_corpus():
    length_counts = {length: 10**9 + length**3 for length in range(1, 257)}
    assert len(plan_sequences(length_counts, 256)) < 3 * 256


def test_sequences_preserve_tokens_of_edge_case_documents(
    spark, codec, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(3000, 1),
        generate_text(3, 2),
        generate_text(3, 2),
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"pieces": F.lit(1), "length": F.lit("mine")}
    )
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(docs, codec, 16, end_id=2), 16
    )
    rows = sorted(
        collect_sorted(assigned_df), key=lambda row: (row["doc_id"], row["piece"])
    )
    assert_gapless(rows, 16)
    sequences = {
        row.sequence_id: row.tokens
        for row in packing.assemble_sequences(assigned_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in rows:
        assert row["start"] == len(ids_by_doc[row["doc_id"]]) and (
            row["piece"] == 0 or row["length"] == 16
        )
        tokens = sequences[row["sequence_id"]]
        ids_by_doc[row["doc_id"]] += struct.unpack_from(
            f"<{row['length']}I", tokens, 4 * row["offset"]
        )
    assert list(ids_by_doc.values()) == [
        [*library_tokenizer.encode(text or "").ids, 2] for text in texts
    ]


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = collect_sorted(
        queries.packing_manifest(
            table(spark, "doc_id long, text string", [(1, "a"), (None, None)] * 700)
        )
    )
    assert len(rows) == 1400 and len({row["sequence_id"] for row in rows}) == 3
    assert_gapless(rows, 1024)
    assert queries.packing_manifest(make_documents_df(spark, [])).collect() == []


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_chunks_to_sequences(
            table(spark, "length long", [(3,), (9,), (None,)]), 8
        )


def test_query_padding_overhead_is_below_one_percent(
    spark, sample_dir, library_tokenizer
):
    rows = collect_sorted(queries.best_fit_packing(spark, sample_dir))
    assert_gapless(rows, 1024)
    assert (
        len({row["sequence_id"] for row in rows})
        < 1.01 * sum(row["length"] for row in rows) / 1024
    )
    docs = collect_sorted(queries.read_input(spark, sample_dir, "documents"))
    ids_by_doc = {
        doc["doc_id"]: [*library_tokenizer.encode(doc["text"]).ids, 2] for doc in docs
    }
    for row in rows:
        chunk = ids_by_doc[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
