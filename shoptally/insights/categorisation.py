"""Naive Bayes prediction of a product's category from its name and description.

The model is a table of weights by word and category, and scoring is a join, so the vocabulary
can be of any size. Uninformative words, such as colours, are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between
from shoptally.operators.joins import skew_aware_join
from shoptally.operators.ranking import first_per_group
from shoptally.scratch import checkpoint, save_with_metrics
from shoptally.sources.shop import Shop

# Pseudocount that smooths each word's category distribution towards the prior.
_SMOOTHING = 5
# Minimum information gain to keep a word, as a fraction of its cross-entropy against the prior.
_MIN_INFORMATION = 0.3
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


class CategoryModel:
    """Naive Bayes classifier trained on categorised products created before `trained_until`."""

    def __init__(self, shop: Shop, trained_until: date) -> None:
        categories = shop.categories.selectExpr(
            "id AS categoria_id", "id AS categoria_actual"
        )
        catalog = shop.products.withColumnRenamed("id", "producto_id")
        products = skew_aware_join(catalog, categories, ["categoria_id"], "left")
        is_training = created_between(until=trained_until) & F.isnotnull(
            "categoria_actual"
        )
        self._examples = products.filter(is_training)
        self._others = products.filter(~is_training.eqNullSafe(True))
        self._sizes, metrics = save_with_metrics(
            checkpoint,
            self._examples.groupBy("categoria_id").agg(F.count("*").alias("size")),
            examples="coalesce(sum(size), 1)",
            most_common="min_by(categoria_id, struct(-size, categoria_id))",
        )
        self._example_count = metrics["examples"]
        self._most_common = F.lit(metrics["most_common"]).cast("bigint")

    def suggest(self) -> DataFrame:
        """Predict `categoria_sugerida` for non-training products; default to the majority class."""
        words = _tokenize_products(self._others, "producto_id")
        scores = (
            skew_aware_join(words, self._weights(), ["word"])
            .groupBy("producto_id", "categoria_id")
            .agg(F.expr("max(base) + sum(weight) AS score"))
        )
        top_categories = first_per_group(
            scores, ["producto_id"], [F.desc("score"), "categoria_id"]
        )
        suggestion = F.coalesce("categoria_id", self._most_common).alias(
            "categoria_sugerida"
        )
        return (
            self._others.select("producto_id", "categoria_actual")
            .join(top_categories, "producto_id", "left")
            .select("producto_id", "categoria_actual", suggestion)
        )

    def review(self, suggestions: DataFrame) -> DataFrame:
        """Evaluate accuracy on labelled products against a majority-class baseline."""
        predictions_expr = "stack(2, 'modelo', categoria_sugerida, 'base', most_common) AS (metodo, guess)"
        return (
            suggestions.filter("categoria_actual IS NOT NULL")
            .withColumn("most_common", self._most_common)
            .selectExpr("categoria_actual", predictions_expr)
            .groupBy("metodo")
            .agg(
                F.expr("count(*) AS productos"),
                F.expr("avg(int(guess <=> categoria_actual)) AS exactitud"),
            )
        )

    def _weights(self) -> DataFrame:
        """Return log odds as integers scaled by 1e6, so sums and ties are order-independent."""
        counts = (
            _tokenize_products(self._examples, "categoria_id")
            .groupBy("word", "categoria_id")
            .count()
        )
        word_window = Window.partitionBy("word")
        information_gain = F.sum(F.expr("count * ln(count / sightings / prior)")).over(
            word_window
        )
        cross_entropy = F.sum(F.expr("-count * ln(prior)")).over(word_window)
        return (
            counts.join(self._sizes, "categoria_id")
            .withColumn("prior", F.col("size") / self._example_count)
            .withColumn("sightings", F.sum("count").over(word_window))
            .withColumn("telling", information_gain >= cross_entropy * _MIN_INFORMATION)
            .filter("telling")
            .selectExpr(
                "word",
                "categoria_id",
                "bigint(1e6 * ln(prior)) AS base",
                f"bigint(1e6 * log1p(count / ({_SMOOTHING} * prior))) AS weight",
            )
        )


def _tokenize_products(products: DataFrame, key_col: str) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "nombre", "descripcion"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    return products.select(key_col, F.explode(words).alias("word"))
