from hashlib import sha256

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
from tideloom.llm import bpe, queries

FRAGMENTS = [
    *"  \n\tasZ1.'é\xa0\u2003\u3000中😀\x1c\x85\0\u0558",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_batch_encoding_matches_library_tokenizer_and_round_trips(
    codec, library_tokenizer, texts
):
    ids = codec.encode(texts)
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


def test_edge_case_long_and_duplicate_rows_round_trip(spark, codec, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, "a" * 200_001, generate_text(50_000, 1)]
    docs = make_documents_df(spark, texts).withColumns(
        {"Token_IDs": F.lit("mine"), "decoded": F.lit(7), "a.b": F.lit(1)}
    )
    rows = collect_sorted(bpe.decode(bpe.encode(docs.union(docs), codec), codec))
    assert list(rows[0]) == ["doc_id", "text", "a.b", "token_ids", "decoded"]
    assert rows[::2] == rows[1::2]
    assert [row["token_ids"] for row in rows[::2]] == [
        library_tokenizer.encode(text or "").ids for text in texts
    ]
    assert [row["decoded"] for row in rows[::2]] == [text or "" for text in texts]
    assert bpe.encode(make_documents_df(spark, []), codec).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, codec, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("😀").ids[:1]
    rows = [(0, None), (1, [64, None, -1, 10**6]), (2, partial_char_ids)]
    tokens_df = table(spark, "doc_id long, token_ids array<int>", rows)
    assert [row["decoded"] for row in collect_sorted(bpe.decode(tokens_df, codec))] == [
        "",
        "a",
        "\ufffd",
    ]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.load("word_bpe_49k.json")


def test_query_returns_token_counts_and_hashes_for_sample_documents(
    spark, small_dir, library_tokenizer
):
    docs = collect_sorted(queries.read_input(spark, small_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted(queries.bpe_round_trip(spark, small_dir)), strict=True
    ):
        ids = library_tokenizer.encode(doc["text"]).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(doc["text"].encode()).hexdigest()
