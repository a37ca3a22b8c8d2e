from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    mutate_text,
    generate_text,
    table,
    words_of,
)
from tideloom.llm import queries, substrings


def brute_force_dedup(texts, width):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(ngram)
        yield [word for position, word in enumerate(words) if position not in removed]


def assert_matches_brute_force(spark, texts, width, **options):
    rows = collect_sorted(
        substrings.remove_duplicate_substrings(
            make_documents_df(spark, texts), width, **options
        )
    )
    for row, text, expected_words in zip(
        rows, texts, brute_force_dedup(texts, width), strict=True
    ):
        assert words_of(row["kept_text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(words_of(text)) - len(expected_words),
        )


@pytest.mark.parametrize(
    ("alphabet", "width"), [("ab", 10), ("abcd", 5), ("abcdefghijklmnopqrstuvwxyz", 2)]
)
def test_handles_graphs_with_many_branches_and_cycles(spark, alphabet, width):
    rng = Random(width)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, width, block_bytes=100)


def test_handles_duplicates_shared_passages_cycles_and_edge_cases(spark):
    passage = generate_text(60, 0)
    original = generate_text(300, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 500,
        "x y z " * 40,
        generate_text(19, 2),
        generate_text(19, 2),
        generate_text(20, 3),
        generate_text(20, 3),
    ]
    texts += [
        f"{generate_text(30, seed)}\n{passage}\t{generate_text(30, seed + 100)}"
        for seed in range(10, 50)
    ]
    texts += (
        [mutate_text(original, 3, seed) for seed in range(40)]
        + [original] * 30
        + [generate_text(60_000, 4) + " " + passage]
    )
    assert_matches_brute_force(spark, texts, 20)


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    def make_colliding_edges(words, width, buckets):
        doc_indices, starts, hashes = words.windows(width, words.hashes())
        return doc_indices, starts, hashes % np.uint64(3000)

    monkeypatch.setattr(substrings, "_edges", make_colliding_edges)
    assert_matches_brute_force(
        spark,
        [
            generate_text(100, seed % 20) + " " + generate_text(30, seed + 50)
            for seed in range(25)
        ],
        20,
    )


def test_compacted_paths_end_at_branch_nodes(spark):
    texts = [
        ("1", "a b c d e"),
        ("2", "a b c d e"),
        ("3", "z a b c x y"),
        ("4", "a b c x y"),
    ]
    walks = substrings.repeated_walks(
        table(spark, "source string, text string", texts), 2, 1000
    )
    paths = substrings.compact_paths(walks, 2, 1000).collect()
    assert sorted(map(tuple, paths)) == [
        ("1", 0, 2, b"a b c"),
        ("1", 2, 2, b"c d e"),
        ("3", 3, 2, b"c x y"),
    ]


def test_preserves_whitespace_and_extra_columns_with_duplicate_and_null_keys(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (3, " x\n\na  b\tc\ny \n"),
        (4, "z a b c\n"),
        (None, "a b c"),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    conflicting_df = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("source", "marks", "marked_source", "n_words")
        }
    )
    deduplicated = collect_sorted(
        substrings.remove_duplicate_substrings(conflicting_df, 3)
    )
    assert [row["kept_text"] for row in deduplicated] == [
        "a b c",
        "a b c",
        " x\n\ny \n",
        "z",
        "",
    ]
    assert deduplicated[2]["removed_spans"] == [{"start": 1, "end": 4}]
    assert [
        deduplicated[2][name]
        for name in ("source", "marks", "marked_source", "n_words")
    ] == ["mine", "mine", "mine", 5]


def test_handles_input_without_duplicates(spark):
    assert_matches_brute_force(spark, [], 20)
    assert_matches_brute_force(spark, [None, generate_text(50, 1)], 20)


def test_query_returns_sha256_of_deduplicated_words(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in collect_sorted(queries.read_input(spark, sample_dir, "documents"))
    ]
    digests = [
        sha256(" ".join(words).encode()).hexdigest()
        for words in brute_force_dedup(texts, 20)
    ]
    assert [
        row["kept_sha256"]
        for row in collect_sorted(queries.substring_dedup(spark, sample_dir))
    ] == digests
