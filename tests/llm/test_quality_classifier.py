import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_text,
    table,
)
from tideloom.llm import quality_classifier, queries
from tideloom.llm.boosting import sigmoid
from tideloom.llm.rule_ensemble import fit_lasso, fit_rules


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    indicators = rng.random((3000, 12)) < 0.4
    labels = (
        rng.random(3000) < sigmoid(2.0 * indicators[:, 0] - 3.0 * indicators[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso(indicators, labels, np.full(12, 40.0))
    residuals = labels - sigmoid(intercept + indicators @ weights)
    assert list(np.sign(weights)) == [1, -1] + [0] * 10
    assert [residuals.sum(), *residuals @ indicators[:, :2]] == pytest.approx(
        [0, 40, -40], abs=0.05
    )
    assert np.abs(residuals @ indicators).max() <= 40.05


def test_learns_conjunction_and_compiles_to_native_expressions(spark):
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 2] <= 0.4)
    model = fit_rules(features[:2000], labels[:2000].astype(float), "xyz")
    assert len(model.weights) < 25 and " and " in model.describe()[0]
    test_df = table(
        spark,
        "doc_id long, x double, y double, z double",
        [(n, *features[n]) for n in range(2000, 3000)],
    )
    scored = test_df.withColumn("score", model.probability())
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    assert (
        np.mean([row["score"] > 0.5 for row in collect_sorted(scored)] == labels[2000:])
        > 0.98
    )


def test_fits_and_scores_edge_case_rows(spark):
    texts = [
        generate_text(60, seed).upper() if seed % 2 else generate_text(60, seed)
        for seed in range(60)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(40)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(50_000, 0)]
    )
    docs = docs.union(docs).withColumns(
        {name: F.lit("mine") for name in ("score", "words", "row", "label")}
    )
    model = quality_classifier.fit_classifier(
        docs, table(spark, "doc_id long, quality int", labels), max_rows=30
    )
    rows = collect_sorted(quality_classifier.score_quality(docs, model))
    assert rows[::2] == rows[1::2] and all(
        0 <= row["score"] <= 1 and row["words"] == "mine" for row in rows
    )
    filtered_df = quality_classifier.drop_low_scores(docs, model, 0.5)
    assert filtered_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in collect_sorted(filtered_df.filter("doc_id < 60"))][
        ::2
    ] == list(range(0, 60, 2))


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    docs = make_documents_df(spark, ["one", "two", None])
    model = quality_classifier.fit_classifier(
        docs, table(spark, "doc_id long, quality int", marks)
    )
    assert [
        row["score"]
        for row in collect_sorted(quality_classifier.score_quality(docs, model))
    ] == pytest.approx([score] * 3)


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored = queries.quality_scores(spark, sample_dir)
    labels = queries.read_input(spark, sample_dir, "labels")
    labelled = scored.join(labels, "doc_id")
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in labelled.filter("held_out").collect()
            ]
        )
        > 0.95
    )

    flipped_labels = labelled.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_input(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(scored)
