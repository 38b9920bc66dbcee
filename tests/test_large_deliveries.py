"""Tests for the monthly ranking and its per-batch shuffle volume with auto-broadcast disabled."""

from datetime import date, datetime

import pytest

from shoptally import Store
from shoptally.operators.key_ranges import prune_by_id_ranges
from shoptally.reports import measures
from shoptally.session import create_local_df
from shoptally.sources.incremental import AggregateTable
from shoptally.streaming.sales import TopProducts
from tests.support.compare import collect_tuples
from tests.support.shuffles import count_shuffled_rows
from tests.support.standard_runs import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def order(order_id, month, status="pagado"):
    return {
        "id": order_id,
        "status": status,
        "created_at": month and datetime(2024, month, 9),
    }


def line(order_id, product_id, subtotal=1):
    return {"orden_id": order_id, "producto_id": product_id, "subtotal": subtotal}


def test_monthly_aggregate_shuffle_volume_is_bounded(spark, export, out):
    lines = [
        line(month, product_id) for month in range(1, 13) for product_id in range(200)
    ]
    folder = export(
        productos=[{"id": product_id} for product_id in range(200)],
        ordenes=[order(month, month) for month in range(1, 13)],
        orden_detalles=lines,
    )
    assert count_shuffled_rows(
        spark, TopProducts(spark, folder, out).catch_up
    ) < 4 * len(lines)


def test_order_id_ranges_are_computed_without_shuffling_every_id(spark, export, out):
    lines = [line(order_id, 1) for order_id in range(3000)]
    orders = [order(order_id, 1) for order_id in range(3000)]
    folder = export(productos=[{"id": 1}], ordenes=orders, orden_detalles=lines)
    shuffled_row_count = count_shuffled_rows(
        spark, TopProducts(spark, folder, out).catch_up
    )
    assert shuffled_row_count < 1.1 * (len(lines) + len(orders))


@pytest.mark.usefixtures("many_partitions")
def test_range_pruning_includes_narrow_gaps_and_skips_wide_gaps(spark):
    boundary_ids = [-(2**63), 2**63 - 1]
    df = spark.range(-100, 100).union(
        create_local_df(spark, zip(boundary_ids), "id long")
    )
    keys_df = create_local_df(
        spark, zip([-50, -1, 2, 2, None, 28, 31, 42, *boundary_ids]), "k long"
    )
    pruned_df = prune_by_id_ranges(df, keys_df, "k", min_gap=10)
    expected = [-50, -1, 0, 1, 2, 28, 29, 30, 31, 42, *boundary_ids]
    assert sorted(collect_tuples(pruned_df)) == sorted(zip(expected))


@pytest.mark.parametrize("limit, is_broadcast", [(2, True), (1, False)])
def test_unknown_product_ids_are_broadcast_only_within_limit(
    shop_with, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(measures, "MAX_BROADCAST_IDS", limit)
    shop = shop_with(
        productos=[{"id": product_id} for product_id in (1, 1, 2, None)],
        orden_detalles=[line(1, product_id) for product_id in (1, 1, 2, 8, 8, 9, None)],
    )
    referenced_ids_df = shop.lines.select("producto_id").distinct()
    matched_df = measures.filter_to_known_products(shop.lines, shop, referenced_ids_df)
    assert ("BroadcastExchange" in get_physical_plan(matched_df)) == is_broadcast
    assert (
        "Exchange hashpartitioning" in get_physical_plan(matched_df)
    ) != is_broadcast
    assert sorted(collect_tuples(matched_df, "producto_id")) == [(1,), (1,), (2,)]


def test_aggregate_table_initial_load_and_incremental_merge(spark, out):
    schema = "k bigint, n bigint, amount bigint"
    totals = AggregateTable(Store(spark, out), "t", schema, ["k"])
    first_batch = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 7),
        (2, -1, -7),
        (3, 1, None),
        (None, 1, 1),
    ]
    totals.add(create_local_df(spark, first_batch, schema))
    assert collect_tuples(totals.read().orderBy("k")) == [
        (None, 1, 1),
        (1, 2, 10),
        (3, 1, None),
    ]
    totals.add(create_local_df(spark, [(None, 1, 1), (3, 1, 4)], schema), summed=True)
    assert collect_tuples(totals.read().orderBy("k")) == [
        (None, 2, 2),
        (1, 2, 10),
        (3, 2, 4),
    ]


def test_ranking_handles_nulls_duplicates_and_orphans(spark, export, out):
    valid_lines = [line(1, 1, 5), line(1, 1, 5), line(1, 2, None), line(2, 2, 3)]
    unknown_product_lines = [line(1, 9, 99), line(1, None, 99)]
    excluded_order_lines = [line(order_id, 1, 99) for order_id in (3, 4, 5, 6, None)]
    folder = export(
        productos=[{"id": product_id, "nombre": "p"} for product_id in (1, 2, None)],
        ordenes=[
            *(order(1, 1), order(2, 2), order(2, 2)),
            *(
                order(3, 1, "cancelado"),
                order(4, 1, None),
                order(5, None),
                order(None, 1),
            ),
        ],
        orden_detalles=valid_lines + unknown_product_lines + excluded_order_lines,
    )
    assert sorted(collect_tuples(TopProducts(spark, folder, out).catch_up())) == [
        (date(2024, 1, 1), 1, 1, "p", 10),
        (date(2024, 1, 1), 2, 2, "p", None),
        (date(2024, 2, 1), 1, 2, "p", 6),
    ]
