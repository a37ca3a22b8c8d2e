"""Filter out documents that are too short, repetitive, or tokenisation outliers for their script and language."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.llm.fertility import MEASURES, FertilityGauge
from tideloom.llm.frames import (
    quoted_col,
    other_columns,
    broadcast_per_worker,
    stage,
    unique_column_name,
    sanitised_text_col,
    with_arrow_columns,
)
from tideloom.llm.text_statistics import BASE_COUNTS, CharacterClassCounter, base_counts
from tideloom.llm.words import Words


class ScriptThresholds(NamedTuple):
    """A script's letter pattern and the tokenisation thresholds for normal prose in that script."""

    letters: str
    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float


# Some scripts have low vocabulary coverage, so even valid text has short tokens and frequent byte fallback.
SCRIPT_THRESHOLDS = {
    "latin": ScriptThresholds(r"\p{Latin}", 1.0, 8.0, 0.25),
    "cyrillic": ScriptThresholds(r"\p{Cyrillic}", 1.0, 7.0, 0.3),
    "greek": ScriptThresholds(r"\p{Greek}", 0.8, 6.0, 0.4),
    "arabic": ScriptThresholds(r"\p{Arabic}", 0.7, 5.0, 0.4),
    "hebrew": ScriptThresholds(r"\p{Hebrew}", 0.7, 5.0, 0.5),
    "devanagari": ScriptThresholds(r"\p{Devanagari}", 0.4, 4.0, 0.8),
    "thai": ScriptThresholds(r"\p{Thai}", 0.5, 4.0, 0.7),
    "han_kana": ScriptThresholds(r"[\p{Han}\p{Hiragana}\p{Katakana}]", 0.5, 3.0, 0.75),
    "hangul": ScriptThresholds(r"\p{Hangul}", 0.5, 3.0, 0.7),
    "other": ScriptThresholds(r"\p{L}", 0.2, 8.0, 1.0),
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, fixed per-script thresholds, and tolerances below the per-language median.

    A text of n tokens may fall below the median by ``fertility_slack`` (a fraction of characters per token) and by
    ``entropy_slack`` (bits of collision entropy). Both are scaled by 1 + sqrt(``noisy_tokens`` / n) because short
    texts have higher variance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_token_entropy: float = 2.5
    fertility_slack: float = 0.2
    entropy_slack: float = 0.55
    noisy_tokens: int = 100
    scripts: dict[str, ScriptThresholds] = field(default_factory=SCRIPT_THRESHOLDS.copy)


def measure(
    docs: DataFrame,
    gauge: FertilityGauge,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add the base counts, fertility metrics and dominant ``script``, which is null if the text has no letters."""
    get_analysers = broadcast_per_worker(
        docs.sparkSession,
        (
            gauge,
            CharacterClassCounter(
                [thresholds.letters for thresholds in rules.scripts.values()]
            ),
        ),
    )
    scripts = np.array(list(rules.scripts))

    def compute_batch_metrics(texts: pa.Array) -> dict:
        fertility_gauge, script_counter = get_analysers()
        words = Words.of(texts)
        letter_counts = script_counter.count(texts)
        counts = base_counts(texts, words)
        script = pa.array(
            scripts[letter_counts.argmax(axis=1)], mask=~letter_counts.any(axis=1)
        )
        return (
            counts
            | fertility_gauge.measure(words, counts["word_chars"])
            | {"script": script}
        )

    fields = [
        *(f"{name} long" for name in BASE_COUNTS),
        *(f"{name} double" for name in MEASURES),
        "script string",
    ]
    return with_arrow_columns(
        docs, ", ".join(fields), compute_batch_metrics, sanitised_text_col(text_col)
    )


def _compute_group_medians(metrics: DataFrame, group_key: Column) -> DataFrame:
    """Compute exact medians per group. Duplicates count once, and rounding keeps the partial aggregates small."""
    distinct_metrics = metrics.select(group_key.alias("group"), *MEASURES).distinct()
    medians = (
        F.median(F.round(name, 2)).alias(name)
        for name in ("chars_per_token", "collision_entropy")
    )
    return distinct_metrics.groupBy("group").agg(F.struct(*medians))


def _script_threshold(rules: QualityRules, threshold_name: str) -> Column:
    values = [
        float(getattr(thresholds, threshold_name))
        for thresholds in rules.scripts.values()
    ]
    return F.map_from_arrays(F.lit(list(rules.scripts)), F.lit(values))[F.col("script")]


def evaluate_rules(
    metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    language: str | None = "lang",
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first rejection ``reason``, if any, to the output of ``measure``.

    Medians are computed per language and script over all rows that pass the base rule. A null language is treated
    as a separate language, and ``language=None`` groups by script only. Null and empty texts fail the base rule,
    and duplicate rows get the same result.
    """
    metrics = stage(metrics, "quality-measures")
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    group_key = F.struct(
        (quoted_col(language) if language else F.lit(None))
        .cast("string")
        .alias("language"),
        "script",
    )
    group_col = unique_column_name(metrics, "band_group")
    median_col = unique_column_name(metrics, "band_median")
    medians = stage(
        _compute_group_medians(
            metrics.filter(~too_short & ~repetitive), group_key
        ).toDF(group_col, median_col),
        "medians",
    )

    chars_per_token = F.col("chars_per_token")
    group_median = F.col(median_col)
    tolerance_scale = 1 + F.sqrt(rules.noisy_tokens / F.greatest("n_tokens", F.lit(1)))
    min_chars_per_token = group_median["chars_per_token"] * (
        1 - rules.fertility_slack * tolerance_scale
    )
    min_collision_entropy = (
        group_median["collision_entropy"] - rules.entropy_slack * tolerance_scale
    )
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(F.isnull("script"), "no_letters")
        .when(
            F.col("fallback_share") > _script_threshold(rules, "max_fallback_share"),
            "byte_fallback",
        )
        .when(
            chars_per_token
            < F.greatest(
                _script_threshold(rules, "min_chars_per_token"), min_chars_per_token
            ),
            "short_tokens",
        )
        .when(
            chars_per_token > _script_threshold(rules, "max_chars_per_token"),
            "long_tokens",
        )
        .when(F.col("token_entropy") < rules.min_token_entropy, "low_entropy")
        .when(F.col("collision_entropy") < min_collision_entropy, "low_entropy")
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "kept": F.isnull(reason),
        "reason": reason,
    }
    with_medians = metrics.join(medians, group_key == F.col(group_col), "left")
    return with_medians.select(
        *other_columns(metrics, result_columns),
        *(value.alias(name) for name, value in result_columns.items()),
    )


def drop_rejected(
    docs: DataFrame,
    gauge: FertilityGauge,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, with their columns unchanged.

    Rejected rows are anti-joined on text digest and language, so no primary key is needed. The join key is salted
    with the other columns to spread large groups of duplicates across tasks. ``docs`` is read twice and must
    return the same rows both times.
    """
    language_expr = (
        (quoted_col(language) if language else F.lit(None))
        .cast("string")
        .alias("language")
    )
    digest = F.unhex(F.sha2(sanitised_text_col(text_col), 224)).alias("digest")
    salt = F.xxhash64(
        language_expr,
        *(column.cast("string") for column in other_columns(docs, [text_col])),
    ).alias("salt")
    join_key = F.struct(digest, language_expr, salt)
    join_key_col = unique_column_name(docs, "same")
    metrics = measure(
        docs.select(
            join_key.alias(join_key_col),
            language_expr,
            quoted_col(text_col).alias("text"),
        ),
        gauge,
        rules,
    )
    rejected_keys = (
        evaluate_rules(metrics.drop("text"), rules, "language")
        .filter(~F.col("kept"))
        .select(join_key_col)
        .distinct()
    )
    return docs.join(
        stage(rejected_keys, "rejected").hint("shuffle_hash"),
        join_key == F.col(join_key_col),
        "anti",
    )
