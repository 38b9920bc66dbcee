"""Tests for the command-line interface."""

import pytest

from shoptally import Store
from shoptally.cli import build_parser, main
from tests.support.compare import collect_tuples


def test_help_lists_reports_jobs_and_streams():
    help_text = build_parser().format_help()
    for command in (
        "big_spenders",
        "check_unique",
        "reset_and_seed",
        "stream_unpaid_orders",
    ):
        assert command in help_text
    for command in (
        "stored_rule_violations",
        "lookalike_keys",
        "repeated_orders",
        "diff_exports",
    ):
        assert command in help_text


def test_append_rows_inserts_file_atomically(spark, export, tmp_path, capsys):
    data_dir = export(usuarios=[{"id": 1}])
    csv_path = tmp_path / "orders.csv"
    command = [
        "append_rows",
        "--data-dir",
        data_dir,
        "--table",
        "ordenes",
        "--rows",
        str(csv_path),
    ]
    csv_path.write_text("usuario_id,total\n1,1.00499\n2,5\n1,-1\n")
    assert main(command) == 1 and Store(spark, data_dir).version == 0
    violations_df = spark.read.parquet(capsys.readouterr().err.split()[-1])
    assert sorted(collect_tuples(violations_df, "usuario_id", "regla")) == [
        (1, "rango"),
        (2, "referencia"),
    ]

    csv_path.write_text("usuario_id,total\n1,1.00499\n")
    assert main(command) == 0
    assert collect_tuples(
        Store(spark, data_dir).read("ordenes"), "id", "total", "status"
    ) == [(1, 1, "pendiente")]


def test_report_accepts_parameters_and_publishes_output(spark, folders, out, capsys):
    options = ["--n", "2", "--statuses", "pagado", "enviado", "--output-dir", out]
    assert (
        main(["top_categories_by_revenue", "--data-dir", folders["sample"], *options])
        == 0
    )
    assert "total_ventas" in capsys.readouterr().out
    assert Store(spark, out).read("top_categories_by_revenue").count() == 2


def test_job_accepts_directories_and_as_of_date(spark, folders, out):
    dir_options = ["--data-dir", folders["empty"], "--output-dir", out]
    assert main(["sales_report_run", *dir_options, "--as-of", "2025-05-04"]) == 0
    assert "2025-05-04" in Store(spark, out).notes["inactive_customers_90d"]["grain"]


def test_stream_processes_available_data_and_stops(spark, folders, out):
    assert (
        main(
            [
                "stream_daily_sales",
                "--data-dir",
                folders["awkward"],
                "--output-dir",
                out,
            ]
        )
        == 0
    )
    assert Store(spark, out).version == 1 and not spark.streams.active


def test_missing_table_is_reported_without_traceback(spark, out, capsys):
    assert main(["sales_by_status", "--data-dir", out]) == 1
    assert "ordenes.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["big_spenders"],
        ["big_spenders", "--data-dir", "x", "--min-spend", "much"],
        [
            "append_table_batches",
            "--data-dir",
            "x",
            "--output-dir",
            "y",
            "--table",
            "other",
        ],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
