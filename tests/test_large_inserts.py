"""Tests for unique and foreign key validation on loads too large to broadcast."""

import re

import pytest

from shoptally.loading.rules import (
    find_conflicting_keys,
    find_conflicting_rows,
    find_foreign_key_violations,
)
from shoptally.operators import joins
from tests.support.compare import collect_tuples


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "check, offenders",
    [
        (
            lambda incoming_df, stored_df: find_conflicting_rows(
                incoming_df, stored_df, ["id"]
            ),
            range(500),
        ),
        (
            lambda incoming_df, stored_df: find_foreign_key_violations(
                incoming_df, "id", stored_df
            ),
            range(500, 600),
        ),
    ],
    ids=["unique", "reference"],
)
def test_key_checks_avoid_full_shuffle_of_stored_table(spark, capsys, check, offenders):
    incoming_df = spark.range(600).selectExpr(
        "id AS fila_id", "1 AS lote_id", "id * 100 AS id"
    )
    violations_df = check(incoming_df, spark.range(50_000))
    assert sorted(row.fila_id for row in violations_df.collect()) == list(offenders)
    violations_df.explain("formatted")
    shuffled_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffled_row_counts)) < 2_000


@pytest.mark.parametrize("block_bits", [1, 19])
def test_key_checks_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(joins, "_BLOCK_BITS", block_bits)
    stored_df = spark.range(8_000).selectExpr("nullif(id % 4000, 1) AS id")
    incoming_df = spark.range(2_005).selectExpr(
        "id AS fila_id",
        "1 AS lote_id",
        "int(if(id > 2002, NULL, least(id * 2, 4002))) AS id",
    )
    conflicts_df = find_conflicting_keys(incoming_df, stored_df, ["id"])
    assert sorted(
        collect_tuples(conflicts_df, "id", "filas_carga", "filas_guardadas")
    ) == [
        *((key, 1, 2) for key in range(0, 4000, 2)),
        (4002, 2, 0),
    ]
    orphans_df = find_foreign_key_violations(incoming_df, "id", stored_df)
    assert sorted(collect_tuples(orphans_df, "fila_id")) == [(2000,), (2001,), (2002,)]
