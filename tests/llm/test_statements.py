"""Tests that corpus queries with a SQL equivalent return the same rows as that SQL."""

import pytest

from mintlake.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, write_corpus
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.warc_round_trip: queries.WARC_ROUND_TRIP_SQL,
    queries.repeated_windows: queries.REPEATED_WINDOWS_SQL,
    queries.infilling_examples: queries.INFILLING_EXAMPLES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tmp_path, query):
    texts = [
        text for (text,) in read_sample_rows("documents", "text", scale="sf0.001")
    ] + EDGE_CASE_TEXTS
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), pages=pages)

    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
