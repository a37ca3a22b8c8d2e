from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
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
from tideloom.llm import queries
from tideloom.llm.components import connected_components
from tideloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tideloom.llm.odd_sketches import MinHash


def get_shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def assert_matches_brute_force(actual_df, texts, threshold_pct):
    shingle_sets, roots = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]
    assert [tuple(row.values()) for row in collect_sorted(actual_df)] == expected


@pytest.mark.parametrize("tile_bytes", [4 << 20, 6000])
def test_groups_near_threshold_are_independent_of_tile_size(spark, tile_bytes):
    original = generate_text(200, 0)
    chain = [generate_text(150, 1)]
    long_text = generate_text(30_000, 2)
    for seed in range(12):
        chain.append(mutate_text(chain[-1], 2, seed))
    variants = [mutate_text(original, 1 + seed % 6, seed) for seed in range(70)]
    texts = [
        *variants,
        *(mutate_text(text, 1, 100 + seed) for seed, text in enumerate(variants[::2])),
        *chain,
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "One Two",
        "one\ttwo",
        "É",
        "é",
        long_text,
        mutate_text(long_text, 9, 1),
        *[generate_text(40, 3)] * 50,
    ]
    Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), MinHash(threshold=0.85), tile_bytes=tile_bytes
    )
    assert_matches_brute_force(groups_df, texts, 85)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(generate_text(104, seed).split()[:size])
        for seed, size in [(0, 104), (0, 89), (1, 104), (1, 88)]
    ]
    rows = collect_sorted(
        group_near_duplicates(make_documents_df(spark, texts), MinHash(threshold=0.85))
    )
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3]


def test_odd_sketches_estimate_high_jaccard_similarities():
    minhash = MinHash()
    original = generate_text(1000, 0)
    texts = [
        original,
        *(mutate_text(original, n_edits, n_edits) for n_edits in range(20)),
        generate_text(1000, 1),
    ]
    sketches = minhash.sketches(
        minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    )
    estimates = minhash.estimate(np.bitwise_count(sketches ^ sketches[0]).sum(axis=1))
    exact_jaccard = [
        len(get_shingles(text) & get_shingles(original))
        / len(get_shingles(text) | get_shingles(original))
        for text in texts
    ]
    assert np.abs(estimates - exact_jaccard)[:-1].mean() < 0.025
    assert estimates[-1] < minhash.least_estimate() < estimates[:-1].min()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, 0)
    other_text = generate_text(100, 1)
    rows = [
        (1, text),
        (1, text),
        (2, mutate_text(text, 1, 0)),
        (3, other_text),
        (4, None),
        (5, None),
        (None, other_text),
    ]
    docs = table(spark, "doc_id long, text string", rows).withColumns(
        {"dropped": F.lit(1), "kept": F.lit(False)}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduped_df)] == [1, 3, 4, 5, None]


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
        (None, 1),
    ]
    actual = dict(
        connected_components(table(spark, "one long, other long", edges)).collect()
    )
    assert actual == dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in collect_sorted(queries.read_input(spark, sample_dir, "documents"))
    ]
    assert_matches_brute_force(queries.minhash_near_dedup(spark, sample_dir), texts, 85)
