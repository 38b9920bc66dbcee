"""Product recommendations based on the best sellers in the categories each customer buys from.

A product's score for a customer is its share of its category's purchases, times the customer's
purchases in that category, plus its share of all purchases, times `_POPULARITY_WEIGHT`.

Candidate pruning gives an exact top `n` without scoring the whole catalog for each customer.
Products are ranked by popularity within scopes (the `shelf` column): one per category and one
global. If a customer has bought `owned` products in a scope, its top `n + owned` include at least
`n` they have not bought. Lower ranks can therefore be pruned, as can products in other scopes that
score below the product at that cutoff rank.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.operators.ordered import expand_ranges, compute_running_totals
from shoptally.operators.ranking import top_per_group
from shoptally.reports.measures import (
    join_lines_to_orders,
    valid_orders,
    with_customer,
    with_product,
)
from shoptally.scratch import save_with_count, materialize
from shoptally.sources.shop import Shop

# Weight of global popularity, equivalent to this many of the customer's own purchases.
_POPULARITY_WEIGHT = 15
_USER_ITEM_KEY = ["usuario_id", "producto_id"]
_CATEGORY_SCOPES_EXPR = "explode(array(string(categoria_id), 'all')) AS shelf"


def get_purchases(
    shop: Shop, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Return the distinct pairs of existing customers and products in a period's valid orders."""
    orders = with_customer(
        valid_orders(shop).filter(created_between(since, until)), shop
    )
    pairs = (
        join_lines_to_orders(shop, orders, "usuario_id")
        .select(*_USER_ITEM_KEY)
        .distinct()
    )
    return with_product(pairs, shop, "categoria_id")


def estimate_candidate_pairs(shop: Shop, n: int) -> int:
    """Estimate how many customer-product pairs are scored for top-`n` recommendations."""
    return shop.lines.count() + min(n, shop.products.count()) * shop.customers.count()


class Recommender:
    """Popularity-based recommender for the customers in a history from `get_purchases`."""

    def __init__(self, history: DataFrame) -> None:
        self._history, self._purchases = save_with_count(materialize, history)
        buyer_counts = (
            self._history.groupBy("producto_id", "categoria_id")
            .agg(F.count("*").alias("buyers"))
            .selectExpr("producto_id", "buyers", _CATEGORY_SCOPES_EXPR)
        )
        sort_keys = ["shelf", F.desc("buyers"), "producto_id"]
        self._places = materialize(
            compute_running_totals(buyer_counts, sort_keys, place=F.lit(1)).rows
        )
        self._shelves = materialize(
            self._places.groupBy("shelf").agg(
                F.expr("min(place) AS first"),
                F.expr("max(place) AS last"),
                F.expr("sum(buyers) AS all_buyers"),
                F.expr("max(buyers) AS top_buyers"),
            )
        )

    def personal(self, n: int = 10) -> DataFrame:
        """Return each customer's top `n` products by score, excluding those already bought."""
        return self._lists(
            self._history.selectExpr("usuario_id", _CATEGORY_SCOPES_EXPR), n
        )

    def best_sellers(self, customers: DataFrame, n: int = 10) -> DataFrame:
        """Return the baseline for `customers`: their top `n` unpurchased products by buyer count."""
        customer_history = skew_aware_join(
            self._history, customers, ["usuario_id"], "semi"
        )
        # A literal `shelf` would be constant-folded, leaving the joins without a join key.
        return self._lists(
            customer_history.selectExpr("usuario_id", _CATEGORY_SCOPES_EXPR).filter(
                "shelf = 'all'"
            ),
            n,
        )

    def review(
        self, recommendations: DataFrame, later: DataFrame, n: int = 10
    ) -> DataFrame:
        """Count hits and distinct recommended products for the model and the baseline.

        A hit is a recommendation purchased in `later`. Only customers in `later` are evaluated.
        """
        later = materialize(later.selectExpr(*_USER_ITEM_KEY, "1 AS bought"))
        active_customers = later.select("usuario_id").distinct()
        results_by_method = {
            "modelo": recommendations.join(active_customers, "usuario_id", "semi"),
            "base": self.best_sellers(active_customers, n),
        }
        return (
            union_all(
                df.withColumn("metodo", F.lit(method))
                for method, df in results_by_method.items()
            )
            .join(later, _USER_ITEM_KEY, "left")
            .groupBy("metodo", "producto_id")
            .agg(F.count("bought").alias("hits"))
            .groupBy("metodo")
            .agg(F.sum("hits").alias("aciertos"), F.count("*").alias("productos"))
        )

    def _lists(self, scoped_purchases: DataFrame, n: int) -> DataFrame:
        """Return each customer's top `n` unpurchased products from the scopes they bought in."""
        purchase_counts = materialize(
            scoped_purchases.groupBy("usuario_id", "shelf").agg(
                F.count("*").alias("owned")
            )
        )
        candidates = materialize(self._within_reach(purchase_counts, n))
        scored = (
            expand_ranges(
                self._stretches(purchase_counts, candidates, n),
                "first",
                "last",
                "place",
            )
            .join(candidates, "place")
            .filter("weight * buyers >= to_beat")
            .groupBy(*_USER_ITEM_KEY)
            .agg(F.expr("max(weight * buyers) AS puntaje"))
            .join(self._history, _USER_ITEM_KEY, "anti")
        )
        top_products = top_per_group(
            scored, ["usuario_id"], [F.desc("puntaje"), "producto_id"], n
        )
        return top_products.select("usuario_id", "posicion", "producto_id", "puntaje")

    def _within_reach(self, purchase_counts: DataFrame, n: int) -> DataFrame:
        """Return the ranked products that could be in any customer's top `n`, with buyer counts.

        The result is usually small enough to broadcast, even when the catalog is not. A shuffle on
        `place` would be skewed, sending all customers to the few tasks that hold the best sellers.
        """
        depths = purchase_counts.groupBy("shelf").agg(
            F.expr(f"max(owned) + {n} AS depth")
        )
        return (
            skew_aware_join(
                self._places, self._shelves.join(depths, "shelf"), ["shelf"]
            )
            .filter("place < first + depth")
            .select("place", "producto_id", "buyers")
        )

    def _stretches(
        self, purchase_counts: DataFrame, candidates: DataFrame, n: int
    ) -> DataFrame:
        """Return the candidate rank range, `weight` and score threshold per customer and scope."""
        global_weight = _POPULARITY_WEIGHT / max(self._purchases, 1)
        weighted_scopes = skew_aware_join(
            purchase_counts, self._shelves, ["shelf"]
        ).selectExpr(
            "*",
            f"{global_weight}D + if(shelf = 'all', 0, owned / all_buyers) AS weight",
            f"first + owned + {n - 1} AS place",
        )
        score_lower_bound = F.expr("if(place <= last, weight * buyers, 0)")
        return (
            weighted_scopes.join(candidates, "place", "left")
            .withColumn(
                "to_beat",
                F.max(score_lower_bound).over(Window.partitionBy("usuario_id")),
            )
            .filter("weight * top_buyers >= to_beat")
            .selectExpr(
                "usuario_id", "weight", "to_beat", "first", "least(place, last) AS last"
            )
        )
