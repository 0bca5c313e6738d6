"""Tests that each query with a reference SQL statement returns the same rows and types as that statement."""

import pytest

from ledgerflow.queries import all_queries, sql
from tests.support import assert_same_table, run_reference_query


@pytest.mark.parametrize("query", sql.names())
@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(run, query):
    assert_same_table(run.table, run_reference_query(run.folder, query))


def test_every_sql_statement_has_registered_query():
    assert set(sql.names()) <= set(all_queries())
