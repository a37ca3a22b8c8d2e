"""Check that the exact corpus queries return the same rows as their DuckDB reference SQL."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, mutate_text, generate_text, table
from tideloom.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.minhash_near_dedup: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    long_text = generate_text(300, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        mutate_text(long_text, 2, 0),
        "again " * 50,
        f"{generate_text(25, 2)}\n" * 3,
    ]
    rows = [(i - 3, text, None) for i, text in enumerate(texts)]
    rows += rows[::3]
    table(spark, "doc_id long, text string, lang string", rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, "page_id long, html string, url string", rows).write.parquet(
        str(corpus_dir / "pages.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


def test_base_quality_counts_match_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.BASE_QUALITY_COUNTS, data_dir)
    assert_same_rows(
        queries.fertility_rules(spark, data_dir).select(expected.column_names), expected
    )
