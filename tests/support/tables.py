"""Convert small tables between Python rows and Parquet files without Spark."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptally.model import DELETE_REQUESTS, ORDER_CHANGES, TABLES, Table

ALL_TABLES = (
    *TABLES,
    *(table.load for table in TABLES),
    ORDER_CHANGES,
    DELETE_REQUESTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def get_sample_data_path(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def build_load_rows(table: Table, *batches: list[dict]) -> list[dict]:
    """Build load-table rows from batches of dictionaries containing only the supplied columns."""
    rows = [
        (batch_id, row) for batch_id, batch in enumerate(batches, 1) for row in batch
    ]
    return [
        {
            "fila_id": row_id,
            "lote_id": batch_id,
            "omitidas": sorted(set(table.columns) - set(row)),
            **row,
        }
        for row_id, (batch_id, row) in enumerate(rows, 1)
    ]


def write_file_atomically(path: Path, table: Table, rows: Iterable[dict]) -> None:
    """Write a Parquet file atomically. Table columns missing from a row are written as null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path)


def write_dataset(data_dir: Path, data: Mapping[str, Iterable[dict]]) -> str:
    """Write all tables to `data_dir`. Tables missing from `data` are written empty."""
    for table in ALL_TABLES:
        write_file_atomically(
            data_dir / f"{table.name}.parquet", table, data.get(table.name, [])
        )
    return str(data_dir)


def read_export(data_dir: str) -> dict[str, list[dict]]:
    """Read all tables in `data_dir` as lists of rows, keyed by table name."""
    return {
        t.name: pq.read_table(f"{data_dir}/{t.name}.parquet").to_pylist()
        for t in ALL_TABLES
    }
