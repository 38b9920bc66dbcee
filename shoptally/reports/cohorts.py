"""Monthly customer cohort, retention and churn reports.

Orders of any status are included; undated orders are excluded. Orders are first aggregated to one
row per customer and month, so each customer's window partition is bounded by the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between, month_of, calendar_months_between
from shoptally.functions.money import or_zero, safe_divide
from shoptally.model import AMOUNT_SUM
from shoptally.reports.measures import with_customer
from shoptally.sources.shop import Shop

_MAX_DAYS_IN_MONTH = 31


def signup_cohorts(shop: Shop) -> DataFrame:
    """Count customers by signup month. The month is null for customers with no signup date."""
    return shop.customers.groupBy(month_of()).agg(F.count("*").alias("usuarios"))


def first_purchase_cohorts(shop: Shop) -> DataFrame:
    """Count customers by the month of their first order."""
    dated_orders_df = shop.orders.filter("created_at IS NOT NULL")
    first_orders_df = dated_orders_df.groupBy("usuario_id").agg(
        F.min("created_at").alias("created_at")
    )
    return (
        with_customer(first_orders_df, shop)
        .groupBy(month_of())
        .agg(F.count("*").alias("usuarios"))
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute customer retention and spend by first-purchase cohort and month offset (`meses`)."""
    activity_df = _aggregate_by_customer_month(
        shop, shop.orders, F.sum("total").alias("monto")
    )
    return (
        activity_df.withColumn(
            "cohorte", F.min("mes").over(Window.partitionBy("usuario_id"))
        )
        .groupBy("cohorte", calendar_months_between("cohorte", "mes").alias("meses"))
        .agg(
            F.count("*").alias("usuarios"),
            F.sum("monto").cast(AMOUNT_SUM).alias("monto"),
        )
        .withColumn("tamano", F.max("usuarios").over(Window.partitionBy("cohorte")))
        .withColumn("retencion", safe_divide("usuarios", "tamano"))
        .select("cohorte", "meses", "usuarios", "tamano", "retencion", "monto")
    )


def monthly_churn(
    shop: Shop, as_of: date | None = None, months: int = 36, days: int = 90
) -> DataFrame:
    """Compute churn metrics at the start of each of the last `months` months up to `as_of`.

    At each cutoff (`corte`), a buyer is active if they ordered in the preceding `days` days, and
    inactive otherwise. `perdidos` and `recuperados` count buyers who churned or reactivated since
    the previous cutoff. To avoid a cross join of customers and cutoffs, customers are first counted
    by activity period; the number of distinct periods depends only on the date range.
    """
    if days < _MAX_DAYS_IN_MONTH:
        raise ValueError(
            f"monthly churn needs a period of at least {_MAX_DAYS_IN_MONTH} days"
        )
    last_cutoff = (as_of or date.today()).replace(day=1)
    cutoffs_sql = f"transform(sequence({1 - months}, 0), n -> add_months(DATE '{last_cutoff}', n))"
    cutoff_in_period = "corte > mes AND (proximo IS NULL OR corte <= proximo)"
    state_conditions = {
        "activos": f"{cutoff_in_period} AND corte < vence",
        "inactivos": f"{cutoff_in_period} AND corte >= vence",
        "perdidos": f"{cutoff_in_period} AND corte = vence",
        "recuperados": "vence <= proximo AND corte = add_months(proximo, 1)",
    }
    counts_df = (
        _count_activity_periods(shop, last_cutoff, days)
        .selectExpr("*", f"explode({cutoffs_sql}) AS corte")
        .groupBy("corte")
        .agg(
            *(
                F.expr(f"sum(if({condition}, usuarios, 0)) AS {name}")
                for name, condition in state_conditions.items()
            )
        )
    )
    calendar_df = counts_df.sparkSession.sql(f"SELECT explode({cutoffs_sql}) AS corte")
    return calendar_df.join(counts_df, "corte", "left").select(
        "corte", *map(or_zero, state_conditions)
    )


def _count_activity_periods(shop: Shop, until: date, days: int) -> DataFrame:
    """Count customers by order month (`mes`), next order month (`proximo`) and expiry (`vence`)."""
    orders_df = shop.orders.filter(created_between(until=until))
    expiry_month = F.expr(
        f"add_months(trunc(date(max(created_at)) + {days}, 'month'), 1) AS vence"
    )
    next_order_month = F.lead("mes").over(
        Window.partitionBy("usuario_id").orderBy("mes")
    )
    return (
        _aggregate_by_customer_month(shop, orders_df, expiry_month)
        .withColumn("proximo", next_order_month)
        .groupBy("mes", "proximo", "vence")
        .agg(F.count("*").alias("usuarios"))
    )


def _aggregate_by_customer_month(
    shop: Shop, orders_df: DataFrame, agg_expr: Column
) -> DataFrame:
    dated_orders_df = orders_df.filter("created_at IS NOT NULL")
    return with_customer(
        dated_orders_df.groupBy("usuario_id", month_of()).agg(agg_expr), shop
    )
