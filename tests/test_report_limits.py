"""Test reports at threshold and period boundaries, and with non-default parameters."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoptally.evidence.anomalies import repeated_orders
from shoptally.reports import cohorts, customers, orders
from shoptally.standard import TODAY
from tests.support.compare import collect_tuples

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def shop_of(shop_with):
    """Return a factory that builds a shop with customers 1 to 5 and the given orders.

    Each order is a (customer_id, total, created_at, status) tuple; the last two are optional.
    """

    def build_order(order_id, customer_id, total, created_at=None, status="pagado"):
        return dict(
            id=order_id,
            usuario_id=customer_id,
            total=Decimal(total),
            status=status,
            created_at=created_at,
        )

    return lambda *order_specs: shop_with(
        usuarios=[{"id": n} for n in range(1, 6)],
        ordenes=[
            build_order(order_id, *values)
            for order_id, values in enumerate(order_specs)
        ],
    )


def ids(df):
    return sorted(row[0] for row in collect_tuples(df))


def test_frequent_customers_excludes_cancelled_orders(shop_of):
    shop = shop_of(*[(1, "1")] * 3, *[(2, "1")] * 2, (2, "1", None, "cancelado"))
    assert ids(customers.frequent_customers(shop)) == [1]
    assert ids(customers.frequent_customers(shop, min_orders=2)) == [1, 2]


def test_big_spenders_threshold_is_exclusive(shop_of):
    shop = shop_of((1, "500.00"), (2, "500.01"), (3, "900", None, "cancelado"))
    assert ids(customers.big_spenders(shop)) == [2]


def test_inactivity_cutoff_is_midnight(shop_of):
    midnight = datetime(2025, 10, 23)
    shop = shop_of(
        (1, "1", midnight, "cancelado"),
        (2, "1", midnight - ONE_MICROSECOND),
        (3, "1", None),
        (4, "1", datetime(2030, 1, 1)),
    )
    assert ids(customers.inactive_customers(shop, TODAY, days=90)) == [2, 3, 5]
    assert ids(customers.inactive_customers(shop, TODAY, days=60)) == [1, 2, 3, 5]


def test_report_date_defaults_to_today(shop_of):
    now = datetime.now()
    shop = shop_of(
        (1, "1", now - timedelta(days=80)), (2, "1", now - timedelta(days=100))
    )
    assert ids(customers.inactive_customers(shop)) == [2, 3, 4, 5]


def test_customers_qualify_on_either_optional_threshold(shop_of):
    shop = shop_of(
        (1, "250"), (1, "100"), (2, "80"), (3, "300"), (2, "120"), (1, "60"), (4, "200")
    )
    assert ids(customers.qualifying_customers(shop)) == [1, 2, 3]
    assert ids(customers.qualifying_customers(shop, min_spend=None)) == [1, 2]
    assert ids(customers.qualifying_customers(shop, min_orders=None)) == [1, 3]
    assert ids(customers.qualifying_customers(shop, None, None)) == [1, 2, 3, 4]


def test_mean_avoids_double_rounding(shop_of):
    """The mean is 0.00499975, which becomes 0.01 if it is first rounded to six decimal places."""
    shop = shop_of(*[(1, "0.01")] * 10_000, *[(1, "0")] * 10_001)
    assert collect_tuples(orders.sales_by_status(shop), "promedio_orden") == [(0,)]


def test_repeated_orders_flags_duplicates_within_time_window(shop_of):
    start = datetime(2025, 5, 1, 10, 4)
    max_gap = timedelta(minutes=5)
    timestamps = [start, start, start + max_gap, start + 2 * max_gap + ONE_MICROSECOND]
    shop = shop_of(
        *[(1, "9", ts) for ts in timestamps], (1, "8", start), (2, "9", start)
    )
    assert ids(repeated_orders(shop)) == [1, 2]


def test_monthly_churn_tracks_churn_and_reactivation(shop_of):
    shop = shop_of((1, "1", datetime(2025, 1, 1)), (1, "1", datetime(2025, 6, 30, 23)))
    assert sorted(
        collect_tuples(cohorts.monthly_churn(shop, date(2025, 7, 15), months=7))
    ) == [
        (date(2025, 1, 1), 0, 0, 0, 0),
        (date(2025, 2, 1), 1, 0, 0, 0),
        (date(2025, 3, 1), 1, 0, 0, 0),
        (date(2025, 4, 1), 1, 0, 0, 0),
        (date(2025, 5, 1), 0, 1, 1, 0),
        (date(2025, 6, 1), 0, 1, 0, 0),
        (date(2025, 7, 1), 1, 0, 0, 1),
    ]


def test_monthly_churn_rejects_period_shorter_than_a_month(shop_of):
    with pytest.raises(ValueError, match="at least 31 days"):
        cohorts.monthly_churn(shop_of(), days=30)
