"""Test each standard query against its equivalent DuckDB SQL on all three datasets."""

import pytest

from shoptally.standard import equivalent_sql
from tests.support.compare import assert_matches_sql
from tests.support.standard_runs import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_equivalent_sql(standard, folders, query, data_set):
    sql = equivalent_sql(QUERIES[query])
    assert_matches_sql(standard.table(query, data_set), sql, folders[data_set])


@pytest.mark.parametrize("query", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_schema_is_consistent_across_datasets(standard, query, data_set):
    actual = standard.table(query, data_set).schema
    expected = standard.table(query, "sample").schema
    assert (actual.names, actual.types) == (expected.names, expected.types)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data_set", ["awkward"])
def test_edge_case_dataset_produces_non_empty_results(standard, query, data_set):
    assert standard.table(query, data_set).num_rows > 0
