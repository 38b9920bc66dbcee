"""Tests for product pair counts and their shuffle volume with auto-broadcast disabled."""

import pytest

from shoptally.insights.baskets import products_bought_together
from tests.support.compare import collect_tuples
from tests.support.shuffles import count_shuffled_rows


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_order_lines(products_by_order):
    return [
        {"orden_id": order_id, "producto_id": product_id}
        for order_id, product_ids in products_by_order.items()
        for product_id in product_ids
    ]


def test_order_line_shuffle_volume_is_bounded(spark, shop_with):
    lines = make_order_lines(dict.fromkeys(range(200), range(20)))
    shop = shop_with(
        productos=[{"id": product_id} for product_id in range(20)],
        ordenes=[{"id": order_id, "status": "pagado"} for order_id in range(200)],
        orden_detalles=lines,
    )
    assert count_shuffled_rows(
        spark, lambda: products_bought_together(shop).collect()
    ) < 2 * len(lines)


@pytest.mark.parametrize("repeats", [2, 600])
def test_pair_counts_handle_nulls_duplicates_and_orphans(shop_with, repeats):
    valid_baskets = {
        1: [1, 2] * repeats,
        2: [2, 1, 9, None],
        3: [1, 2, 9, None],
        4: [1] * repeats,
    }
    excluded_baskets = {
        5: [9, None],
        **dict.fromkeys([6, 7, 8, None], [1, 2, 9] * repeats),
    }
    statuses = [(order_id, "pagado") for order_id in (1, 2, 2, 3, 4, 5, None)]
    statuses += [(6, "cancelado"), (7, None)]
    shop = shop_with(
        productos=[{"id": product_id} for product_id in (1, 1, 2, None)],
        ordenes=[{"id": order_id, "status": status} for order_id, status in statuses],
        orden_detalles=make_order_lines(valid_baskets | excluded_baskets),
    )
    assert collect_tuples(products_bought_together(shop)) == [(1, 2, 3, 4, 3, 1.0)]
