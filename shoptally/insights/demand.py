"""Daily demand forecasts per category, modelled as category level times shop-wide seasonality.

A single category has too few sales to show yearly seasonality, so the weekday, month and trend
factors are fitted on the whole shop's daily totals. A category's level is its mean demand adjusted
for those factors. Both use the full history with exponentially decaying weights, and the factors
shrink towards 1 where data is sparse, so the same model works for any length of history.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between, day_of
from shoptally.functions.money import or_zero
from shoptally.functions.vectors import linear_combination
from shoptally.reports.measures import (
    join_lines_to_orders,
    valid_orders,
    with_category,
    with_product,
)
from shoptally.scratch import checkpoint
from shoptally.sources.shop import Shop

# Half-lives of the observation weights used to fit seasonality and level.
_SEASON_HALF_LIFE_DAYS = 730
_LEVEL_HALF_LIFE_WEEKS = 6
# Ridge penalty that shrinks each factor towards 1, in equivalent days of data.
_PRIOR_DAYS = 3
# A week at this multiple of the other weeks' mean (e.g. from a wholesale order) gets half weight.
_OUTLIER_FACTOR = 4


class DemandModel:
    """Forecasts daily units per category in valid orders, for `days` days from `start`."""

    def __init__(self, shop: Shop, start: date, days: int = 28) -> None:
        self._shop, self._days = shop, days
        self._start = f"DATE '{start}'"
        in_period = created_between(until=start + timedelta(days=days))
        lines = join_lines_to_orders(
            shop, valid_orders(shop).filter(in_period), day_of()
        )
        daily_demand = (
            with_product(lines, shop, "categoria_id")
            .groupBy("categoria_id", "dia")
            .agg(F.sum("cantidad").alias("unidades"))
        )
        self._demand = checkpoint(with_category(daily_demand, shop))
        self._history = self._demand.filter(f"dia < {self._start}")

    def forecast(self) -> DataFrame:
        """Return the forecast (`pronostico`) per category and day, fitted on days before `start`.

        `unidades` is the actual demand, where data is available.
        """
        seasonal_factor = self._fit_season()
        horizon = self._shop.categories.selectExpr(
            "id AS categoria_id", f"explode(sequence(0, {self._days - 1})) AS step"
        )
        predicted_units = F.round(F.expr("greatest(level, 0)") * seasonal_factor, 6)
        return (
            horizon.selectExpr("categoria_id", f"{self._start} + step AS dia")
            .join(self._levels(seasonal_factor), "categoria_id", "left")
            .join(self._demand, ["categoria_id", "dia"], "left")
            .select(
                "categoria_id",
                "dia",
                or_zero("unidades"),
                predicted_units.alias("pronostico"),
            )
        )

    def review(self, forecast: DataFrame) -> DataFrame:
        """Evaluate total absolute error against a naive baseline that repeats the previous week."""
        weekday_expr = "weekday(dia) AS weekday"
        last_week = self._history.filter(f"dia >= {self._start} - 7").selectExpr(
            "categoria_id", weekday_expr, "double(unidades) AS repeated"
        )
        predictions_expr = "stack(2, 'modelo', pronostico, 'base', coalesce(repeated, 0)) AS (metodo, guess)"
        return (
            forecast.selectExpr("*", weekday_expr)
            .join(last_week, ["categoria_id", "weekday"], "left")
            .selectExpr("unidades", predictions_expr)
            .groupBy("metodo")
            .agg(
                F.expr("sum(unidades) AS unidades"),
                F.expr("sum(guess) AS pronostico"),
                F.expr("sum(abs(guess - unidades)) AS error_absoluto"),
            )
        )

    def _fit_season(self) -> Column:
        """Fit the seasonal factor for `dia` by weighted ridge regression on log daily units."""
        age_expr = f"datediff({self._start}, dia)"
        features = [
            # The trend flattens in the distant past to limit the leverage of outlying old dates.
            f"-asinh({age_expr} / 365)",
            *(f"double(weekday(dia) = {weekday})" for weekday in range(7)),
            *(f"double(month(dia) = {month})" for month in range(1, 13)),
        ]
        cross_products = (
            self._history.groupBy("dia")
            .agg(F.expr("log1p(greatest(sum(unidades), 0)) AS label"))
            .selectExpr("dia", f"array(1D, {', '.join(features)}, label) AS row")
            .selectExpr("*", "posexplode(row) AS (i, left)")
            .selectExpr("*", "posexplode(row) AS (j, right)")
            .groupBy("i", "j")
            .agg(
                F.expr(
                    f"sum(pow(0.5, {age_expr} / {_SEASON_HALF_LIFE_DAYS}) * left * right)"
                )
            )
        )
        moments = np.zeros((len(features) + 2, len(features) + 2))
        for i, j, value in cross_products.collect():
            moments[i, j] = value
        penalty = np.diag([0, *[_PRIOR_DAYS] * len(features)])
        _, *coefficients = np.linalg.lstsq(
            moments[:-1, :-1] + penalty, moments[:-1, -1]
        )[0]
        return F.exp(linear_combination(features, coefficients, 0.0))

    def _levels(self, seasonal_factor: Column) -> DataFrame:
        """Return each category's weighted mean deseasonalised daily units since its first sale."""
        history_with_age = self._history.withColumn(
            "age", F.expr(f"datediff({self._start}, dia)")
        )
        weekly_units = history_with_age.groupBy(
            "categoria_id", F.expr("(age - 1) div 7 AS week")
        ).agg(F.sum(F.col("unidades") / seasonal_factor).alias("units"))
        weekly_rates = (
            history_with_age.groupBy("categoria_id")
            .agg(F.max("age").alias("oldest"))
            .selectExpr("*", "explode(sequence(0, (oldest - 1) div 7)) AS week")
            .join(weekly_units, ["categoria_id", "week"], "left")
            .selectExpr(
                "categoria_id",
                "least(7, oldest - 7 * week) AS days",
                "coalesce(units, 0) / days AS rate",
                f"days * pow(0.5, week / {_LEVEL_HALF_LIFE_WEEKS}) AS weight",
            )
        )

        def leave_one_out_sum(expr: str) -> Column:
            return F.sum(F.expr(expr)).over(
                Window.partitionBy("categoria_id")
            ) - F.expr(expr)

        baseline_rate = F.greatest(
            F.try_divide(
                leave_one_out_sum("weight * rate"), leave_one_out_sum("weight")
            ),
            F.lit(0),
        )
        outlier_score = F.col("rate") / (_OUTLIER_FACTOR * baseline_rate + 1)
        return (
            weekly_rates.withColumn("trust", F.col("weight") / (1 + outlier_score**2))
            .groupBy("categoria_id")
            .agg(F.expr("sum(trust * rate) / sum(trust) AS level"))
        )
