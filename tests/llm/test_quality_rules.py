import base64
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_text,
    table,
    words_of,
)
from tideloom.llm import quality_rules, queries
from tideloom.llm.fertility import FertilityGauge
from tideloom.llm.text_statistics import BASE_COUNTS
from tideloom.llm.words import Words

VALID_TEXTS = {
    "latin": "The ferry leaves the harbour at dawn, and by noon most passengers have found a quiet place on deck.",
    "cyrillic": "Паром выходит из гавани на рассвете, и к полудню почти все пассажиры находят тихое место на палубе.",
    "greek": "Το πλοίο φεύγει από το λιμάνι την αυγή και ως το μεσημέρι οι επιβάτες έχουν βρει μια ήσυχη θέση.",
    "arabic": "تغادر العبارة الميناء عند الفجر وبحلول الظهر يكون معظم الركاب قد وجدوا مكانا هادئا على السطح",
    "devanagari": "नाव सुबह बंदरगाह से निकलती है और दोपहर तक अधिकतर यात्री एक शांत जगह ढूँढ लेते हैं।",
    "han_kana": "渡船 在 黎明 离开 港口， 到了 中午 大多数 乘客 都在 甲板上 找到了 安静的 地方。",
    "hangul": "배는 새벽에 항구를 떠나고 정오가 되면 대부분의 승객은 갑판에서 조용한 자리를 찾는다.",
}


@pytest.fixture(scope="module")
def gauge():
    return FertilityGauge.load()


def brute_force_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def collect_quality_results(spark, gauge, texts):
    return collect_sorted(
        quality_rules.evaluate_rules(
            quality_rules.measure(make_documents_df(spark, texts), gauge), language=None
        )
    )


def test_base_counts_match_brute_force_on_edge_case_and_random_texts(spark, gauge):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", "#< "], k=rng.randrange(80)))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 0),
        generate_text(9, 1),
        generate_text(10, 1),
    ]
    texts += [
        f"v w x y z {generate_text(filler_length, 2)} v w x y z"
        for filler_length in (39, 40)
    ]
    for row, text in zip(
        collect_quality_results(spark, gauge, texts), texts, strict=True
    ):
        expected = brute_force_counts(text)
        assert [row[name] for name in BASE_COUNTS] == expected
        assert row["base_failed"] == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )


def test_fertility_metrics_for_single_token_words(gauge):
    metrics = gauge.measure(Words.of(pa.array(["the\nthe  and for", ""])), [12, 0])
    assert [values[0] for values in metrics.values()] == pytest.approx(
        [4, 3, 0, 1.5, 1.807], abs=1e-3
    )
    assert [values[1] for values in metrics.values()] == [0] * 5


def test_accepts_valid_text_in_every_script(spark, gauge):
    rows = collect_quality_results(spark, gauge, list(VALID_TEXTS.values()))
    assert [(row["script"], row["reason"]) for row in rows] == [
        (script, None) for script in VALID_TEXTS
    ]


def test_rejects_low_quality_text_with_expected_reason(spark, gauge):
    # The base64 blobs and garbled text are synthetic test data.
    rng = Random(0)
    texts_by_reason = {
        "short_tokens": " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(40)
        ),
        "byte_fallback": " ".join(
            word + chr(rng.randrange(0xE000, 0xF000))
            for word in generate_text(100, 1).split()
        ),
        "low_entropy": " | ".join(generate_text(200, 2).split()),
        "no_letters": " ".join(str(rng.random()) for _ in range(50)),
    }
    rows = collect_quality_results(
        spark,
        gauge,
        [
            *texts_by_reason.values(),
            *(generate_text(200, seed) for seed in range(10, 30)),
        ],
    )
    assert [row["reason"] for row in rows] == [*texts_by_reason, *[None] * 20]


def test_thresholds_are_per_language_and_not_biased_by_duplicates(spark, gauge):
    def make_pipe_delimited_text(seed):
        return " | ".join(generate_text(200, seed).split())

    rows = [(seed, "plain", generate_text(200, seed)) for seed in range(5)] + [
        (5, "plain", make_pipe_delimited_text(5))
    ] * 20
    rows += [
        (seed, "barred", make_pipe_delimited_text(seed)) for seed in range(6, 9)
    ] + [(None, None, generate_text(50, 9)), (9, "plain", None)]
    docs = table(spark, "doc_id long, lang string, text string", rows)
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("same", "kept", "script", "language")}
    )
    filtered_df = quality_rules.drop_rejected(docs, gauge)
    assert filtered_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(filtered_df)] == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        None,
    ]


def test_large_duplicate_groups_do_not_skew_partitions(spark, gauge, configure):
    configure("spark.sql.adaptive.enabled", False)
    docs = make_documents_df(
        spark, [generate_text(40, 1), "too short"] * 400
    ).withColumn("tags", F.create_map("doc_id", "doc_id"))
    partition_counts = (
        quality_rules.drop_rejected(docs, gauge, language=None)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 400 and max(sizes) < 100


def test_query_agrees_with_quality_labels(spark, sample_dir):
    labels = queries.read_input(spark, sample_dir, "labels")
    labelled = queries.fertility_rules(spark, sample_dir).join(labels, "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.15
