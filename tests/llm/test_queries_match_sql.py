import pytest

from tests.comparing import assert_matches_sql
from tradewatch.llm import queries, sql

REFERENCE_SQL = {
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_embeddings: sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query, sample_dir):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)
