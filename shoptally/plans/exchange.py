"""CSV import and export of the five tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptally.evidence.audits import table_counts
from shoptally.model import TABLES, Table
from shoptally.operators.inspection import fingerprint
from shoptally.plans.job import ControlError, open_input_and_output
from shoptally.session import run_concurrently
from shoptally.sources.csv_files import read_csv, write_csv
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

_CSV_FOLDERS_KEY = "csv_folders"


def export_csv(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each table as a folder of CSV files and return the row counts read back from them.

    The export is published only after every table has been read back and reconciled with its input.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    folders = {table.name: store.new_folder(table.name) for table in TABLES}

    def export_table(table: Table) -> None:
        folder = store.files.location(folders[table.name])
        write_csv(shop[table], table, folder)
        fingerprints = fingerprint(shop[table]).union(
            fingerprint(read_csv(spark, table, folder))
        )
        if len(set(fingerprints.collect())) != 1:
            raise ControlError(f"{folder} does not read back as {table.name}")

    run_concurrently(spark, (partial(export_table, table) for table in TABLES))
    store.notes[_CSV_FOLDERS_KEY] = folders
    store.publish()
    return table_counts(open_csv(spark, output_dir))


def import_csv(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Publish the tables of a CSV export as Parquet and return their row counts."""
    shop = open_csv(spark, csv_dir)
    store = Store(spark, output_dir)
    store.replace_all({table.name: shop[table] for table in TABLES})
    store.publish()
    return table_counts(Shop.read(spark, output_dir))


def open_csv(spark: SparkSession, csv_dir: str) -> Shop:
    """Open a dataset from the output of `export_csv` or a folder of `<table>.csv` files."""
    store = Store(spark, csv_dir)

    def open_table(table: Table) -> DataFrame:
        folder = store.notes.get(_CSV_FOLDERS_KEY, {}).get(
            table.name, f"{table.name}.csv"
        )
        return read_csv(spark, table, store.files.location(folder))

    return Shop(open_table)
