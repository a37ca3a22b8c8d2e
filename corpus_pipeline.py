"""Pipeline from raw documents to training sequences: two quality filters, two deduplication steps, then packing.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages except the last
preserve the input columns. Every stage accepts an empty DataFrame; see the individual operators for how null ids and
duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.llm.fertility import FertilityGauge
from tideloom.llm.frames import other_columns, stage
from tideloom.llm.near_duplicates import drop_near_duplicates
from tideloom.llm.odd_sketches import MinHash
from tideloom.llm.quality_classifier import drop_low_scores
from tideloom.llm.quality_rules import drop_rejected
from tideloom.llm.queries import (
    MIN_QUALITY_SCORE,
    REPEAT_WINDOW_WORDS,
    packing_manifest,
    fit_quality_model,
    read_input,
)
from tideloom.llm.substrings import remove_duplicate_substrings
from tideloom.session import build_session
from tideloom.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or outside their fertility bounds."""
    return drop_rejected(docs, FertilityGauge.load())


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The model is trained on the raw table, which still contains negative examples."""
    return drop_low_scores(docs, fit_quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (similarity threshold 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings across the corpus and update ``n_chars``. Drop documents whose words are all removed."""
    input_df = docs.select(
        "doc_id", "text", F.struct(*other_columns(docs, ["text"])).alias("row")
    )
    deduped_df = remove_duplicate_substrings(input_df, REPEAT_WINDOW_WORDS)
    updates = {
        "text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(
            F.col("text")
        )
    }
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            F.col("n_removed") > 0, F.length("kept_text")
        ).otherwise(F.col("row.n_chars"))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 1,024-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage.

    Tables are written under ``output`` by stage name, or to shared scratch space if ``output`` is not set.
    """
    docs = read_input(spark, sf_dir, "documents")
    workspace = Workspace.claim(spark, output) if output else None
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name, workspace)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
