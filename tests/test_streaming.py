"""Test streaming correctness after each micro-batch, with out-of-order data and across restarts."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptally import Store
from shoptally.model import LINES, ORDER_CHANGES, ORDERS
from shoptally.sources.footers import SchemaError
from shoptally.standard import NOW, equivalent_sql
from shoptally.streaming import queries
from shoptally.streaming.alerts import OrderMismatches, UnpaidOrders
from shoptally.streaming.ingest import ORDERS_QUARANTINE, IngestOrders
from shoptally.streaming.sales import DailySales, SalesByStatus, TopProducts
from tests.support.compare import assert_matches_sql, to_multiset, collect_dicts
from tests.support.tables import ALL_TABLES, write_file_atomically

NUM_MICRO_BATCHES = 3
STREAMS = {
    "stream_ingest_orders": (
        partial(IngestOrders, now=NOW, merge_every=2),
        [ORDERS.load],
    ),
    "stream_daily_sales": (DailySales, [ORDERS]),
    "stream_sales_by_status": (SalesByStatus, [ORDER_CHANGES]),
    "stream_top_products": (TopProducts, [LINES]),
    "stream_order_mismatches": (OrderMismatches, [ORDERS, LINES]),
    "stream_unpaid_orders": (UnpaidOrders, [ORDER_CHANGES]),
}


class StreamingSourceFolder:
    """A source directory that receives `streaming_tables` in micro-batches, in random row order."""

    def __init__(
        self, folder: Path, rows_by_table: dict, streaming_tables: list
    ) -> None:
        self.folder = folder
        rng = random.Random(3)
        self._waiting = {
            t: rng.sample(rows_by_table[t.name], len(rows_by_table[t.name]))
            for t in streaming_tables
        }
        for table in set(ALL_TABLES) - set(streaming_tables):
            write_file_atomically(
                folder / f"{table.name}.parquet", table, rows_by_table[table.name]
            )

    def deliver(self, batch_id: int) -> None:
        for table, rows in self._waiting.items():
            file = self.folder / f"{table.name}.parquet" / f"{batch_id}.parquet"
            write_file_atomically(file, table, rows[batch_id::NUM_MICRO_BATCHES])


def test_rejected_orders_are_quarantined_unchanged(spark, folders, contents, out):
    IngestOrders(spark, folders["awkward"], out).catch_up()
    quarantined = collect_dicts(
        Store(spark, out).read(ORDERS_QUARANTINE).drop("resultado")
    )
    assert quarantined and not to_multiset(quarantined) - to_multiset(
        contents("awkward")["carga_ordenes"]
    )


def test_running_stream_processes_one_new_file_per_micro_batch(
    spark, contents, tmp_path, out
):
    source = StreamingSourceFolder(tmp_path / "in", contents("awkward"), [ORDERS])
    source.deliver(0)
    job = DailySales(spark, str(source.folder), out, files_per_delivery=1)
    streaming_query = job.follow("1 second")
    try:
        streaming_query.processAllAvailable()
        source.deliver(1)
        source.deliver(2)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    sql = equivalent_sql(queries.stream_daily_sales)
    assert_matches_sql(job.current().toArrow(), sql, source.folder)
    assert Store(spark, out).version == NUM_MICRO_BATCHES


def test_existing_output_without_checkpoint_raises(spark, folders, tmp_path, out):
    DailySales(spark, folders["awkward"], out).catch_up()
    copied_dir = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        DailySales(spark, folders["awkward"], str(copied_dir)).catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_invalid_streaming_source_raises(spark, export, tmp_path, out, name):
    create_job, streaming_tables = STREAMS[name]
    with pytest.raises(FileNotFoundError, match="no data folder"):
        create_job(spark, str(tmp_path / "nowhere"), out).catch_up()

    Store(spark, str(tmp_path / "published")).publish()
    with pytest.raises(FileNotFoundError, match="output of a job"):
        create_job(spark, str(tmp_path / "published"), out).catch_up()

    file = Path(export(), f"{streaming_tables[-1].name}.parquet")
    column = streaming_tables[-1].columns[-1]
    pq.write_table(pq.read_table(file).drop(column), file)
    with pytest.raises(SchemaError, match=f"lacks {column}"):
        create_job(spark, str(file.parent), out).catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_dir_returns_empty_result(spark, tmp_path, out, name):
    assert STREAMS[name][0](spark, str(tmp_path), out).catch_up().isEmpty()


def test_new_file_with_missing_column_fails_running_stream(
    spark, contents, tmp_path, out
):
    source = StreamingSourceFolder(tmp_path / "in", contents("awkward"), [ORDERS])
    source.deliver(0)
    streaming_query = DailySales(spark, str(source.folder), out).follow("1 second")
    try:
        streaming_query.processAllAvailable()
        first_file = source.folder / "ordenes.parquet" / "0.parquet"
        pq.write_table(
            pq.read_table(first_file).drop("status"), first_file.with_name(".draft")
        )
        first_file.with_name(".draft").rename(first_file.with_name("1.parquet"))
        with pytest.raises(StreamingQueryException, match="lacks status"):
            streaming_query.awaitTermination(120)
    finally:
        streaming_query.stop()
    assert Store(spark, out).version == 1
