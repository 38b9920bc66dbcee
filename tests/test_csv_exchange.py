"""Tests that CSV round trips are lossless and malformed records are rejected."""

from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoptally import Shop, Store
from shoptally.model import CATEGORIES, TABLES
from shoptally.plans import exchange
from shoptally.plans.job import ControlError
from shoptally.session import create_local_df
from shoptally.sources import csv_files
from tests.support.compare import to_multiset, collect_dicts, collect_tuples

HEADER = "id,usuario_id,total,status,created_at,updated_at"


def test_all_tables_round_trip_across_time_zones(
    spark, folders, contents, tmp_path, configure
):
    csv_dir = str(tmp_path / "csv")
    parquet_dir = str(tmp_path / "parquet")
    exchange.export_csv(spark, folders["awkward"], csv_dir)
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    exchange.import_csv(spark, csv_dir, parquet_dir)
    shop = Shop.read(spark, parquet_dir)
    for table in TABLES:
        assert to_multiset(collect_dicts(shop[table])) == to_multiset(
            contents("awkward")[table.name]
        )


def test_unicode_and_special_character_combinations_round_trip(spark, out):
    # Deliberately garbled synthetic strings for this test.
    special_tokens = ['"', ",", "\\", "%", "N", "0A", "25", " ", "\n", "\r", "\0"]
    texts = [
        "".join(tokens)
        for length in range(5)
        for tokens in product(special_tokens, repeat=length)
    ]
    texts += [
        chr(code_point)
        for code_point in range(0x10100)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    rows = [(n, text, text if n % 7 else None, None) for n, text in enumerate(texts)]
    csv_files.write_csv(
        create_local_df(spark, rows, CATEGORIES.schema), CATEGORIES, out
    )
    assert sorted(collect_tuples(csv_files.read_csv(spark, CATEGORIES, out))) == rows


def test_lossy_export_is_not_published(spark, folders, out, monkeypatch):
    monkeypatch.setitem(csv_files._CSV_OPTIONS, "nullValue", "NULL")
    with pytest.raises(ControlError, match="productos"):
        exchange.export_csv(spark, folders["sample"], out)
    assert Store(spark, out).version == 0


def read_orders(spark, csv_dir: Path, *lines: str):
    (csv_dir / "ordenes.csv").write_text("\n".join(lines) + "\n")
    return exchange.open_csv(spark, str(csv_dir)).orders.collect()


def test_reads_plain_csv_file(spark, tmp_path):
    [order] = read_orders(
        spark, tmp_path, HEADER, "1,2,3.50,pagado,2026-01-02 03:04:05.000006,%N"
    )
    assert (order.total, order.created_at.microsecond, order.updated_at) == (
        3.5,
        6,
        None,
    )


# Deliberately malformed records for this test.
@pytest.mark.parametrize(
    "header, record",
    [
        (HEADER, "one,2,3.50,pagado,%N,%N"),
        (HEADER, "1,2,3.505,pagado,%N,%N"),
        (HEADER, "1,2,10000000000.00,pagado,%N,%N"),
        (HEADER, "1,2,3.50,%N,%N,%N"),
        (HEADER, "1,2,3.50,pagado,yesterday,%N"),
        (HEADER, "1,2,3.50,pagado,%N"),
        (HEADER, "1,2,3.50,pagado,%N,%N,more"),
        (HEADER.replace("id,usuario_id", "usuario_id,id"), "1,2,3.50,pagado,%N,%N"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, header, record):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_orders(spark, tmp_path, header, record)
