"""Customer segmentation with k-means on recency, frequency and spend (RFM).

Each feature is transformed with `ln(1 + x)` and standardised to mean 0 and variance 1. Customers
are first binned into a fine grid, and k-means runs on the weighted cells. The cell count barely
grows with the number of customers, so several restarts are cheap. The lowest-cost model is kept.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.vectors import nearest_centroid
from shoptally.reports.customers import recency_frequency_spend
from shoptally.scratch import checkpoint, save_with_count, save_with_metrics
from shoptally.session import run_concurrently
from shoptally.sources.shop import Shop

RFM_FEATURES = {
    "eje_recencia": "recencia_dias",
    "eje_ordenes": "ordenes",
    "eje_gasto": "gasto",
}

_CELL_WIDTH = 0.1
_NUM_RESTARTS = 3


def segment(shop: Shop, as_of: date | None = None, k: int = 5) -> DataFrame:
    """Return each buyer's raw and scaled RFM features and `segmento` (from 0, by ascending spend)."""
    log_exprs = {
        feature: f"log1p(greatest({column}, 0))"
        for feature, column in RFM_FEATURES.items()
    }
    rfm, metrics = save_with_metrics(
        checkpoint,
        recency_frequency_spend(shop, as_of),
        **{
            f"mean_{feature}": f"coalesce(avg({expr}), 0)"
            for feature, expr in log_exprs.items()
        },
        **{
            f"spread_{feature}": f"coalesce(stddev_pop({expr}), 0)"
            for feature, expr in log_exprs.items()
        },
    )

    def standardize(feature: str) -> str:
        mean = metrics[f"mean_{feature}"]
        stddev = metrics[f"spread_{feature}"]
        return (
            f"({log_exprs[feature]} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        )

    features_df = rfm.selectExpr(
        "*", *(f"{standardize(feature)} AS {feature}" for feature in RFM_FEATURES)
    )
    centroids = sorted(
        _fit_centroids(features_df, k), key=lambda centroid: centroid[::-1]
    ) or [[0.0] * len(RFM_FEATURES)]
    return features_df.withColumn(
        "segmento", nearest_centroid(list(RFM_FEATURES), centroids)
    )


def review(members: DataFrame) -> DataFrame:
    """Return each segment's size and the means of its scaled and raw RFM features."""
    means = (
        F.avg(column).cast("double").alias(column)
        for column in (*RFM_FEATURES, *RFM_FEATURES.values())
    )
    return members.groupBy("segmento").agg(F.count("*").alias("clientes"), *means)


def _fit_centroids(features_df: DataFrame, k: int) -> list[list[float]]:
    cell_keys = [
        F.expr(f"floor({feature} / {_CELL_WIDTH}) AS cell_{feature}")
        for feature in RFM_FEATURES
    ]
    cell_mean = array_to_vector(F.array(*map(F.avg, RFM_FEATURES)))
    cells, cell_count = save_with_count(
        checkpoint,
        features_df.groupBy(*cell_keys)
        .agg(cell_mean.alias("features"), F.count("*").alias("weight"))
        .sortWithinPartitions(*(f"cell_{feature}" for feature in RFM_FEATURES)),
    )
    if cell_count <= k:
        return [list(cell.features) for cell in cells.collect()]
    estimators = (
        KMeans(k=k, seed=seed, weightCol="weight", maxIter=60, tol=5e-3)
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        (partial(estimator.fit, cells) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
