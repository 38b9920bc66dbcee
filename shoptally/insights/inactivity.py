"""Customer churn prediction with logistic regression.

The model is trained on the period just before the cutoff, whose labels are known by the cutoff.
Orders of any status are included; undated orders are excluded.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between, days_before, days_until
from shoptally.functions.vectors import linear_combination
from shoptally.reports.measures import with_customer
from shoptally.scratch import checkpoint, save_with_metrics
from shoptally.sources.shop import Shop

# Per-customer order aggregates, where `age` is the number of days from the order to the cutoff.
_ACTIVITY_AGGREGATES = {
    "dias_sin_orden": "min(age)",
    "antiguedad": "max(age)",
    "ordenes": "count(age)",
    "ordenes_trimestre": "count_if(age <= 90)",
    "ordenes_ano": "count_if(age <= 365)",
}
_FEATURES = [f"log1p({name})" for name in _ACTIVITY_AGGREGATES] + [
    "dias_sin_orden / 365"
]


def predict(shop: Shop, cutoff: date, days: int = 90) -> DataFrame:
    """Predict each customer's probability of placing no order within `days` days from `cutoff`.

    Only customers with an order before `cutoff` are scored. `inactivo` is the actual outcome in
    the available data, and is never used for training.
    """
    churn_probability = _fit(_examples(shop, days_before(cutoff, days), days))
    return _examples(shop, cutoff, days).select(
        "usuario_id",
        "dias_sin_orden",
        "inactivo",
        F.round(churn_probability, 8).alias("probabilidad"),
    )


def review(predictions: DataFrame) -> DataFrame:
    """Evaluate ROC AUC (`auc`) against a baseline that ranks by days since the last order.

    AUC is computed from a histogram of each score, with probabilities rounded to four decimals.
    """
    scores_expr = (
        "stack(2, 'modelo', round(probabilidad, 4), 'base', double(dias_sin_orden))"
    )
    histogram = (
        predictions.selectExpr("inactivo", f"{scores_expr} AS (metodo, score)")
        .groupBy("metodo", "score")
        .agg(
            F.expr("count_if(inactivo) AS lapsed"),
            F.expr("count_if(NOT inactivo) AS stayed"),
        )
    )
    cumulative_retained = F.sum("stayed").over(
        Window.partitionBy("metodo").orderBy("score")
    )
    return (
        histogram.withColumn("outranked", cumulative_retained - F.col("stayed") / 2)
        .groupBy("metodo")
        .agg(
            F.expr("sum(lapsed + stayed) AS clientes"),
            F.expr("sum(lapsed) AS inactivos"),
            F.expr(
                "try_divide(sum(lapsed * outranked), double(sum(lapsed)) * sum(stayed)) AS auc"
            ),
        )
    )


def _examples(shop: Shop, cutoff: date, days: int) -> DataFrame:
    """Build per-customer features before `cutoff` and a churn label for the next `days` days."""
    orders = shop.orders.filter(created_between(until=cutoff + timedelta(days=days)))
    age = F.when(created_between(until=cutoff), days_until(cutoff, F.col("created_at")))
    activity = (
        orders.withColumn("age", age)
        .groupBy("usuario_id")
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in _ACTIVITY_AGGREGATES.items()
            ),
            F.expr("count_if(age IS NULL) = 0 AS inactivo"),
        )
    )
    return with_customer(activity.filter("ordenes > 0"), shop)


def _fit(examples: DataFrame) -> Column:
    """Return the fitted probability expression, or the smoothed base rate if a class is missing."""
    training_df, metrics = save_with_metrics(
        checkpoint,
        examples.selectExpr(
            f"array({', '.join(_FEATURES)}) AS features", "double(inactivo) label"
        ),
        size="count(*)",
        lapsed="count_if(label = 1)",
    )
    if metrics["lapsed"] in (0, metrics["size"]):
        return F.lit((metrics["lapsed"] + 1) / (metrics["size"] + 2))
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return 1 / (
        1 + F.exp(-linear_combination(_FEATURES, model.coefficients, model.intercept))
    )
