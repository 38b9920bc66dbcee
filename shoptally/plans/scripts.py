"""Run a SQL script of reports and validation queries against the five tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial
from importlib import resources
from threading import Lock
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from shoptally.model import TABLES
from shoptally.plans.job import open_input_and_output
from shoptally.scratch import save_with_count
from shoptally.session import run_concurrently, create_local_df
from shoptally.sources.files import Files
from shoptally.sources.sql_files import Statement, parse_report_metadata, split_script
from shoptally.sources.store import Store

STATEMENT_LOG = "sentencias"

# Views are shared across a session, so scripts on different directories must run serially.
_VIEWS_LOCK = Lock()

_RESULT_PREFIX = "resultado_"
_STATEMENT_RESULT_SCHEMA = (
    "numero int, sentencia string, correcta boolean, error string, resultado string,"
    " filas bigint, valor bigint"
)
_REPORT_METADATA_SCHEMA = "reporte int, paso int, titulo string, grain string, metrica string, control boolean"


class _StatementResult(NamedTuple):
    """A row of the statement log. `valor` holds the query result if it is a single integer."""

    numero: int
    sentencia: str
    correcta: bool
    error: str | None = None
    resultado: str | None = None
    filas: int | None = None
    valor: int | None = None


def run_report_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    script: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run each query in the SQL file `script` and save its result, continuing on failure.

    Statement `n` is published as `resultado_<n>`. Returns the `sentencias` log, which lists each
    statement with its leading comments and its row count or error. Only read-only queries run;
    statements that would modify a table fail. `as_of` overrides CURRENT_DATE. `script` defaults
    to the bundled trading review.
    """
    statements = split_script(_read_script(spark, script, "trading_review.sql"), as_of)
    store, results = _run_statements(spark, data_dir, output_dir, statements)
    log_df = store.replace(
        STATEMENT_LOG, create_local_df(spark, results, _STATEMENT_RESULT_SCHEMA)
    )
    store.publish()
    return log_df


def run_declared_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    script: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run a SQL file of reports, saving each report's title, grain and metric with its results.

    A report consists of a header comment (`REPORTE n: title`, `Grain: ...` and `Métrica: ...`), a
    query, and validation queries under comments that start with `VERIFY`. Execution works as in
    `run_report_script`. The metadata is written to the log and to each result's notes. `faltan`
    lists a report's missing parts: grain, metrica or control. `script` defaults to three bundled
    reports.
    """
    statements = split_script(
        _read_script(spark, script, "declared_reports.sql"), as_of
    )
    store, results = _run_statements(spark, data_dir, output_dir, statements)
    report_metadata = parse_report_metadata(statements)
    reports_with_checks = {
        metadata.reporte for metadata in report_metadata if metadata.control
    }
    rows = []
    for metadata, result in zip(report_metadata, results):
        fields = metadata._asdict() | {
            "control": metadata.reporte in reports_with_checks
        }
        missing = ", ".join(
            field for field in ("grain", "metrica", "control") if not fields[field]
        )
        rows.append((*metadata, missing or None, *result))
        if result.resultado:
            store.notes[result.resultado] = metadata._asdict()
    schema = f"{_REPORT_METADATA_SCHEMA}, faltan string, {_STATEMENT_RESULT_SCHEMA}"
    log_df = store.replace(STATEMENT_LOG, create_local_df(spark, rows, schema))
    store.publish()
    return log_df


def _read_script(spark: SparkSession, script: str | None, bundled: str) -> str:
    if script is None:
        return (resources.files(__package__) / bundled).read_text(encoding="utf-8")
    directory, filename = posixpath.split(script)
    return Files(spark, directory or ".").read_text(filename).removeprefix("\ufeff")


def _run_statements(
    spark: SparkSession, data_dir: str, output_dir: str, statements: Sequence[Statement]
) -> tuple[Store, list[_StatementResult]]:
    """Run the statements and replace any previous results in `output_dir`, without publishing."""
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    sql_text = " ".join(statement.sql for statement in statements).lower()
    store.forget(*(name for name in store.names() if name.startswith(_RESULT_PREFIX)))
    tasks = (partial(_run, store, *args) for args in enumerate(statements, start=1))
    with _VIEWS_LOCK:
        shop.create_views([table for table in TABLES if table.name in sql_text])
        return store, run_concurrently(spark, tasks)


def _run(store: Store, number: int, statement: Statement) -> _StatementResult:
    make_failure = partial(_StatementResult, number, statement.text, False)
    if statement.fault:
        return make_failure(statement.fault)
    table_name = f"{_RESULT_PREFIX}{number:03d}"
    try:
        # Only queries parse inside parentheses, so commands fail before causing side effects.
        result_df = store.spark.sql(f"({statement.sql})")
        saved_df, row_count = save_with_count(
            partial(store.replace, table_name),
            result_df.toDF(*_make_column_names_unique(result_df.columns)),
        )
    except PySparkException as error:
        return make_failure(str(error).strip().splitlines()[0])
    except Py4JJavaError as error:
        return make_failure(error.java_exception.toString().splitlines()[0])
    is_int_scalar = row_count == len(saved_df.columns) == 1 and isinstance(
        saved_df.schema[0].dataType, IntegralType
    )
    value = saved_df.first()[0] if is_int_scalar else None
    return _StatementResult(
        number, statement.text, True, None, table_name, row_count, value
    )


def _make_column_names_unique(columns: Sequence[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names, which queries allow but files do not."""
    unique_names: dict[str, str] = {}
    for column in columns:
        name, suffix = column, 1
        while name.lower() in unique_names:
            suffix += 1
            name = f"{column}_{suffix}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
