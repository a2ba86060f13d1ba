"""Tests that compare corpus reports with DuckDB results wherever an equivalent SQL query exists."""

import pytest

from tests.compare import assert_matches_sql
from tillworks.llm import queries, queries_sql

SQL_BY_REPORT = {
    queries.near_copies: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.mark.parametrize("query", SQL_BY_REPORT)
def test_sample_report_matches_sql(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), SQL_BY_REPORT[query], sample_folder)
