"""Tests for the text queries on sample data: SQL equivalence and executed physical plans."""

import inspect
import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from shoptally.llm import queries
from shoptally.llm.__main__ import main
from shoptally.standard import equivalent_sql
from tests.llm.corpus import generate_prose
from tests.support.compare import to_multiset
from tests.support.standard_runs import get_physical_plan

QUERY_NAMES = [
    name
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
BUILT_INS_ONLY = {"line_dedup", "personal_data_scan", "secret_scan", "source_mix"}


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_cli_query_avoids_expensive_operators_and_matches_sql(
    spark, sample_dir, out, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    main([name, "--data-dir", sample_dir, "--output-dir", out])

    forbidden_pattern = r"Cartesian|NestedLoop|windowspecdefinition\((specifiedwindow|\w+#\d+L? (ASC|DESC))"
    if name in BUILT_INS_ONLY:
        forbidden_pattern += "|Python|Pandas|Arrow"
    assert len(plans) > 1
    assert not re.search(forbidden_pattern, "\n".join(plans))

    if sql := equivalent_sql(getattr(queries, name)):
        with duckdb.connect() as connection:
            for table in ("documents", "benchmark"):
                connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(
                    table
                )
            expected = connection.sql(sql).to_arrow_table()
            actual = connection.read_parquet(f"{out}/*.parquet").to_arrow_table()
        assert actual.schema == expected.schema
        assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_preserves_row_count_for_duplicate_ids_with_different_text(
    spark, table, out, name
):
    # The email address and password are fake test data.
    passage = f"{generate_prose(60, 1)} ann@mail.test password=not-a-real-one"
    texts = [passage, f"{generate_prose(90, 2)}\n{passage}", "short", None]
    rows = [(n, text, None) for n in (None, 1, 2, 3, 4) for text in texts]
    tables = {
        "documents": table(rows, "doc_id long, text string, source string"),
        "pages": table(rows, "page_id long, html string, url string"),
        "benchmark": table(rows, "item_id long, text string, note string"),
        "labels": table(
            [(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{out}/{table_name}.parquet")
    assert len(getattr(queries, name)(spark, out).collect()) == len(rows)
