"""Jobs that train models on the shop's history and publish the results with evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.dates import days_before
from shoptally.insights import (
    categorisation,
    demand,
    inactivity,
    recommendations,
    segments,
)
from shoptally.plans.job import open_input_and_output
from shoptally.session import create_sized_session
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store


def predict_inactivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff: date | None = None,
    days: int = 90,
) -> DataFrame:
    """Predict which customers will place no order in the `days` days starting at `cutoff`.

    `cutoff` defaults to `days` days ago. Publishes and returns `riesgo_inactividad`; its summary
    compares the model against a recency-ranking baseline.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    predictions_df = inactivity.predict(shop, cutoff or days_before(None, days), days)
    return _publish_with_summary(
        store, "riesgo_inactividad", predictions_df, inactivity.review
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date | None = None,
    k: int = 5,
) -> DataFrame:
    """Cluster customers into `k` segments by recency, frequency and monetary value (RFM).

    Publishes and returns `segmentos`; its summary has each segment's size and centroid.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    assignments_df = segments.segment(shop, as_of, k)
    written_df = _publish_with_summary(
        store, "segmentos", assignments_df, segments.review
    )
    return written_df.drop(*segments.RFM_FEATURES)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff: date | None = None,
    n: int = 10,
) -> DataFrame:
    """Recommend `n` new products per customer from purchases before `cutoff` (default: today).

    Publishes and returns `recomendaciones`; its summary counts the recommendations purchased since
    `cutoff` and compares that against a best-seller baseline.
    """
    sized_spark = create_sized_session(
        spark, recommendations.estimate_candidate_pairs(Shop.read(spark, data_dir), n)
    )
    shop, store = open_input_and_output(sized_spark, data_dir, output_dir)
    cutoff = cutoff or date.today()
    model = recommendations.Recommender(
        recommendations.get_purchases(shop, until=cutoff)
    )
    evaluate = partial(
        model.review, later=recommendations.get_purchases(shop, since=cutoff), n=n
    )
    _publish_with_summary(store, "recomendaciones", model.personal(n), evaluate)
    return Store(spark, output_dir, store.version).read("recomendaciones")


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Forecast daily units per category for `days` days from `start` (default: `days` days ago).

    Publishes and returns `pronostico_demanda`; its summary compares the error against a seasonal
    naive baseline that repeats the week before `start`.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    model = demand.DemandModel(shop, start or days_before(None, days), days)
    return _publish_with_summary(
        store, "pronostico_demanda", model.forecast(), model.review
    )


def suggest_product_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    trained_until: date | None = None,
) -> DataFrame:
    """Suggest a category for products that have none or were not created before `trained_until`.

    Publishes and returns `categorias_sugeridas`; its summary compares the accuracy against a
    majority-class baseline.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    model = categorisation.CategoryModel(shop, trained_until or date.today())
    return _publish_with_summary(
        store, "categorias_sugeridas", model.suggest(), model.review
    )


def _publish_with_summary(
    store: Store, name: str, rows: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Publish `rows` as `name`, and an evaluation of the written data as `<name>_resumen`."""
    written_df = store.replace(name, rows)
    store.replace(f"{name}_resumen", evaluate(written_df))
    store.publish()
    return written_df
