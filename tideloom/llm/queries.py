"""Queries that run each corpus operator with production settings on its full input table in a data directory.

Texts and token lists are reported as digests, so runs can be compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.llm import (
    bpe,
    licences,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    substrings,
    warc,
)
from tideloom.llm.fertility import MEASURES, FertilityGauge
from tideloom.llm.odd_sketches import MinHash
from tideloom.llm.rule_ensemble import RuleEnsemble
from tideloom.llm.text_statistics import BASE_COUNTS
from tideloom.sources.tables import table_path
from tideloom.workspace import create_scratch_dir

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
REPEAT_WINDOW_WORDS = 20
MIN_QUALITY_SCORE = 0.3


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, search all the others for the top 20 by inner product."""
    vectors = neighbours.select_valid_vectors(read_input(spark, data_dir, "embeddings"))
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("id") % 20 == 0), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_input(spark, data_dir, "documents"), bpe.BytePairCodec.load()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_duplicate_substrings(docs, REPEAT_WINDOW_WORDS)
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, fertility metrics, filter result and rejection reason, if any."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "lang", "text")
    evaluated = quality_rules.evaluate_rules(
        quality_rules.measure(docs, FertilityGauge.load()).drop("text")
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "reason", "script", *MEASURES
    )


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labelled documents, holding out 20% for evaluation."""
    labels = read_input(spark, data_dir, "labels").filter(~_is_holdout())
    return quality_classifier.fit_classifier(
        read_input(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality_classifier.score_quality(
        read_input(spark, data_dir, "documents"), fit_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and summarise each record. Any corrupt record fails the query."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    warc.write_archives(
        read_input(spark, data_dir, "pages"), archive_dir, revisit_from_bytes=0
    )
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "fault", "start", "file")
    )
    records = warc.read_archives(spark, archive_dir).withColumn(
        "headers", F.coalesce("headers", corruption_error)
    )
    headers = F.col("headers")
    content_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    payload_bytes = F.when(headers["warc-type"] == "revisit", content_length).otherwise(
        F.octet_length("payload")
    )
    return records.select(
        headers[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[warc.REFERS_FIELD.lower()].cast("long").alias("refers_to"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    extracted = main_text.extract_main_text(
        read_input(spark, data_dir, "pages"), main_text.default_model()
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, bpe.BytePairCodec.load(compiled=True), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        SEQUENCE_TOKENS,
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the manifest."""
    return packing_manifest(read_input(spark, data_dir, "documents"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_input(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the matched sentence ids."""
    scanned = licences.scan_licences(read_input(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "category", "sentence_ids")
