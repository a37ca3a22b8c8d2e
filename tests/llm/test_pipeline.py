import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import collect_sorted, mutate_text, generate_text, table
from tideloom.llm import queries
from tideloom.llm.frames import stage

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in TABLES.items():
        table(spark, schema, rows_by_table.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    passage = generate_text(60, 99)
    texts = {seed: generate_text(150, seed) for seed in range(30)} | {
        None: generate_text(150, 98)
    }
    texts |= {
        30: f"{generate_text(150, 30)}\n{passage}",
        31: f"{generate_text(150, 31)}\n{passage}",
        32: passage,
    }
    rejected = {40: None, 41: "", 42: "again and " * 50}
    low_quality = {
        seed: generate_text(150, seed).replace(" ", "\n") for seed in range(50, 70)
    }
    duplicates = {70: texts[0], 71: mutate_text(texts[1], 3, 0)}
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in (texts | rejected | low_quality | duplicates).items()
    ]
    labels = [(doc_id, 1) for doc_id in range(33)] + [
        (doc_id, 0) for doc_id in low_quality
    ]
    data_dir = write_tables(spark, tmp_path, documents=rows + rows[:3], labels=labels)

    docs = queries.read_input(spark, data_dir, "documents")
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("kept", "score", "n_words", "row", "length", "a.b")
        }
    )
    expected_dtypes = docs.dtypes
    remaining_ids = {*texts, *rejected, *low_quality, *duplicates}
    for (name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [rejected, low_quality, duplicates, [32]]
    ):
        docs = stage(transform(spark, docs, data_dir), name)
        remaining_ids -= set(dropped_ids)
        assert (
            docs.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_sorted(docs)} == remaining_ids
        ), name

    expected = {doc_id: text for doc_id, text in texts.items() if doc_id != 32} | {
        31: generate_text(150, 31)
    }
    assert [
        (row["text"], row["n_chars"], row["n_words"]) for row in collect_sorted(docs)
    ] == [
        (expected[doc_id], len(expected[doc_id]), "mine")
        for doc_id in [*range(32), None]
    ]
    manifest = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    assert collect_sorted(manifest) == collect_sorted(
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
    )
    assert spark.read.parquet(f"{data_dir}/out/substring_dedup").count() == len(
        expected
    )


def test_readme_example_runs(spark):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    texts = [
        generate_text(40, 0),
        generate_text(40, 0),
        generate_text(40, 1),
        f"{generate_text(40, 2)}. All rights reserved.",
    ]
    rows = [
        (page_id, None, f"<article><p>{text}</article>")
        for page_id, text in enumerate(texts)
    ]
    namespace = {"pages": table(spark, TABLES["pages"], rows)}
    exec(example, namespace)
    assert [len(row.piece_lengths) for row in namespace["sequences"].collect()] == [2]


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.bpe_round_trip,
        queries.fertility_rules,
        queries.quality_scores,
        queries.warc_round_trip,
        queries.html_main_text,
        queries.licence_scan,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
