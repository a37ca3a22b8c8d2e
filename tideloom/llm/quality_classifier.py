"""Score document quality with a supervised rule ensemble over document-level text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideloom.llm.frames import (
    bounded_sample,
    quoted_col,
    other_columns,
    broadcast_per_worker,
    stage,
    sanitised_text_col,
    with_arrow_columns,
)
from tideloom.llm.rule_ensemble import RuleEnsemble, fit_rules
from tideloom.llm.text_statistics import (
    SYMBOLS,
    CharacterClassCounter,
    term_frequencies,
    line_counts,
    count_repeated_words,
    safe_ratio,
)
from tideloom.llm.words import Words

# Each character in a word counts only towards the first matching character class.
_CHARACTER_SHARES = {
    "capital_share": r"\p{Lu}",
    "small_letter_share": r"[\p{L}\p{M}]",
    "digit_share": r"\p{N}",
    "symbol_share": SYMBOLS,
    "exclamation_share": "[!?]",
    "punctuation_share": r"\p{P}",
}
FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "letterless_word_share",
    "word_variety",
    "top_word_share",
    "repeated_word_share",
    "repeated_line_share",
    *_CHARACTER_SHARES,
)


def _compute_text_features(
    texts: pa.Array, char_counter: CharacterClassCounter
) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    n_words = words.counts
    n_chars = words.total(pc.utf8_length(words.vocabulary))
    n_lines, n_dup_lines = line_counts(texts)
    doc_indices, term_counts = term_frequencies(words.ids, words.offsets)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, doc_indices, term_counts - 1)
    n_alpha_words = words.total(pc.match_substring_regex(words.vocabulary, r"\pL"))
    return {
        "words": n_words.astype(float),
        "word_length": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "letterless_word_share": safe_ratio(n_words - n_alpha_words, n_words),
        "word_variety": safe_ratio(
            np.log2(1 + np.bincount(doc_indices, minlength=len(texts))),
            np.log2(1 + n_words),
        ),
        "top_word_share": safe_ratio(max_repeats, n_words),
        "repeated_word_share": safe_ratio(count_repeated_words(words), n_words),
        "repeated_line_share": safe_ratio(n_dup_lines, n_lines),
    } | dict(zip(_CHARACTER_SHARES, safe_ratio(char_counter.count(texts).T, n_chars)))


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``FEATURES`` columns. They depend only on the text and are all 0 if it has no words."""
    get_char_counter = broadcast_per_worker(
        docs.sparkSession, CharacterClassCounter(list(_CHARACTER_SHARES.values()))
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return with_arrow_columns(
        docs,
        schema,
        lambda texts: _compute_text_features(texts, get_char_counter()),
        sanitised_text_col(text_col),
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 50_000,
) -> RuleEnsemble:
    """Fit a binary rule ensemble on at most ``max_rows`` labelled documents, sampled by key hash.

    Only the sampled keys are broadcast and only their features are collected. Null keys, labels other than 0 or 1
    and documents with conflicting labels are ignored. Duplicate keys count once.
    """
    valid_labels = labels.select(
        quoted_col(key_col).alias("key"),
        quoted_col(label_col).cast("int").alias("label"),
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("key")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    texts = docs.select(
        quoted_col(key_col).alias("key"), quoted_col(text_col).alias("text")
    )
    sampled_labels = bounded_sample(
        stage(consistent_labels.join(texts, "key", "semi"), "labels"), max_rows, "key"
    )
    examples = with_features(texts.join(F.broadcast(sampled_labels), "key"))
    sample = (
        examples.groupBy("key")
        .agg(F.min(F.array("label", *FEATURES)).alias("values"))
        .toArrow()
        .sort_by("key")
    )
    values = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(FEATURES))
    )
    return fit_rules(values[:, 1:], values[:, 0], FEATURES)


def _score_rows(
    docs: DataFrame, model: RuleEnsemble, text_col: str, replacing: list[str]
) -> DataFrame:
    """Return ``score`` with the input columns nested in a ``row`` struct to avoid collisions with feature names."""
    rows = docs.select(
        F.struct(*other_columns(docs, replacing)).alias("row"),
        quoted_col(text_col).alias("text"),
    )
    return with_features(rows).select("row", model.probability().alias("score"))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row without a shuffle. Identical texts get the same score."""
    return _score_rows(docs, model, text_col, replacing=["score"]).select(
        "row.*", "score"
    )


def drop_low_scores(
    docs: DataFrame, model: RuleEnsemble, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return (
        _score_rows(docs, model, text_col, replacing=[])
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )
