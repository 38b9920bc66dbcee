"""Market basket analysis and the product co-purchase graph.

A basket is the set of existing products in one order that was not cancelled. Baskets of every
size are included, and all counts are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.model import LINES
from shoptally.operators.components import connected_components
from shoptally.operators.joins import skew_aware_join
from shoptally.operators.page_rank import page_rank
from shoptally.operators.pairs import Baskets, find_frequent_pairs, build_baskets
from shoptally.reports.measures import filter_to_known_products, valid_lines
from shoptally.scratch import checkpoint, materialize
from shoptally.sources.shop import Shop


def products_bought_together(shop: Shop, min_support: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_support` baskets.

    `lift` is the ratio of the observed co-occurrence count to that expected under independence.
    """
    baskets = _build_baskets(shop)
    return (
        _pairs_with_basket_counts(baskets, min_support)
        .withColumn("baskets", baskets.ids().selectExpr("count(*)").scalar())
        .selectExpr(
            "a AS producto_a",
            "b AS producto_b",
            "shared AS ordenes_juntas",
            "with_a AS ordenes_a",
            "with_b AS ordenes_b",
            "double(shared) * baskets / (double(with_a) * with_b) AS lift",
        )
    )


def product_families(
    shop: Shop, min_support: int = 3, min_jaccard: Decimal = Decimal("0.1")
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_support` baskets and their basket
    sets have a Jaccard similarity of at least `min_jaccard`. A family's id is its lowest product id.

    Products with identical basket sets are connected and have the same neighbours, so only one
    representative of each such group is used to generate pairs.
    """
    basket_items = _build_baskets(shop).members()
    # Fingerprint each product's basket set by its size and a 128-bit hash.
    fingerprint_cols = ["n", "high", "low"]
    fingerprints = basket_items.groupBy("item").agg(
        F.count("*").alias("n"),
        F.expr("bit_xor(xxhash64(basket)) AS high"),
        F.expr("bit_xor(xxhash64(1, basket)) AS low"),
    )
    fingerprints = fingerprints.filter(f"n >= {min_support} AND {min_jaccard} <= 1")
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("item").alias("leader")
    )
    item_mapping = materialize(
        skew_aware_join(fingerprints, representatives, fingerprint_cols).select(
            "item", "n", "leader"
        )
    )

    # Attach basket counts so pairs with very different counts are pruned before the shuffle.
    representative_items = basket_items.join(
        item_mapping.filter("item = leader"), "item"
    )
    items_with_counts = materialize(
        representative_items.selectExpr("basket", "struct(n, item AS id) AS item")
    )
    similar_pairs = find_frequent_pairs(items_with_counts, min_support).filter(
        f"a.n >= b.n * {min_jaccard} AND shared >= (a.n + b.n - shared) * {min_jaccard}"
    )
    similarity_edges = similar_pairs.selectExpr("a.id AS a", "b.id AS b")
    equivalence_edges = item_mapping.filter("item != leader").select("leader", "item")
    families = connected_components(
        similarity_edges.union(equivalence_edges)
    ).withColumnRenamed("node", "id")
    return shop.products.join(families, "id", "left").selectExpr(
        "id AS producto_id",
        "coalesce(component, id) AS familia_id",
        "coalesce(size, 1) AS tamano",
    )


def product_centrality(
    shop: Shop, min_support: int = 3, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each product sharing at least `min_support` baskets with another.

    Edges are weighted by co-occurrence count, and the scores sum to 1.
    """
    edges = find_frequent_pairs(_build_baskets(shop), min_support).toDF(
        "a", "b", "weight"
    )
    return page_rank(edges, damping).toDF("producto_id", "vecinos", "puntaje")


def _build_baskets(shop: Shop) -> Baskets:
    """Materialize the baskets. One shuffle by order both deduplicates and drops invalid orders."""

    def filter_to_valid_orders(df: DataFrame) -> DataFrame:
        basket_shop = shop.replacing(
            {LINES: df.withColumnRenamed("basket", "orden_id")}
        )
        return valid_lines(basket_shop).withColumnRenamed("orden_id", "basket")

    lines = shop.lines.filter("orden_id IS NOT NULL")
    known_product_lines = filter_to_known_products(
        lines, shop, lines.select("producto_id").distinct()
    )
    basket_items = known_product_lines.selectExpr(
        "orden_id AS basket", "producto_id AS item"
    )
    small_baskets, large_baskets = build_baskets(
        basket_items, keep=filter_to_valid_orders
    )
    # A checkpoint preserves partitioning, and thus how pair counting is distributed across tasks.
    return Baskets(checkpoint(small_baskets), large_baskets)


def _pairs_with_basket_counts(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the frequent pairs, with each item's basket count as `with_a` and `with_b`."""
    pairs = find_frequent_pairs(baskets, min_support)
    basket_counts = baskets.members().groupBy("item").count()
    for side in "ab":
        pairs = skew_aware_join(pairs, basket_counts.toDF(side, f"with_{side}"), [side])
    return pairs
