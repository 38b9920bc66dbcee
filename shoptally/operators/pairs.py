"""Exact co-occurrence counts of item pairs, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so large baskets use a prefix filter
(Chaudhuri, Ganti and Kaushik, 2006). For each item, the `min_shared - 1` largest of its large
baskets are deferred. Two items that share `min_shared` baskets must still co-occur in the smallest
of those, which is deferred for neither. Only the remaining baskets generate candidate pairs, and
deferred baskets are checked for those candidates alone. No pair is missed or approximated.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.operators.ranking import top_per_group
from shoptally.scratch import checkpoint, save_with_count, materialize
from shoptally.session import get_shuffle_partitions

LARGE_BASKET_THRESHOLD = 512


class Baskets(NamedTuple):
    """Item sets, stored so that row size is bounded regardless of basket size.

    `small` has one `(basket, items)` row per basket, with sorted items. `large` has one
    `(basket, item, size)` row per item in a basket, and is None if there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None

    def ids(self) -> DataFrame:
        """Return the distinct `basket` IDs."""
        ids = self.small.select("basket")
        return (
            ids
            if self.large is None
            else ids.union(self.large.select("basket").distinct())
        )

    def members(self) -> DataFrame:
        """Return the distinct `(basket, item)` rows."""
        df = self.small.selectExpr("basket", "explode(items) AS item")
        return (
            df if self.large is None else df.union(self.large.select("basket", "item"))
        )


def build_baskets(
    basket_items: DataFrame,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Baskets:
    """Group `(basket, item)` rows into baskets. The input may have duplicates and is rescanned.

    `keep` filters rows by `basket`. If it uses a join, the small baskets need no shuffle beyond
    the one that groups them.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets, large_count = save_with_count(
        materialize, sizes.filter(f"size > {size_threshold}")
    )
    small_basket_items = basket_items
    large_basket_items = None
    if large_count:
        small_basket_items = skew_aware_join(
            basket_items, large_baskets, ["basket"], "anti"
        )
        large_basket_items = materialize(
            keep(skew_aware_join(basket_items, large_baskets, ["basket"]).distinct())
        )
    small_baskets = (
        small_basket_items.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket"
        )
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_set(item)) AS items"))
    )
    return Baskets(keep(small_baskets), large_basket_items)


def find_frequent_pairs(
    basket_items: DataFrame | Baskets,
    min_shared: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return `(a, b, shared)` for items `a < b` that co-occur in at least `min_shared` baskets.

    `basket_items` is either `(basket, item)` rows or the result of `build_baskets`.
    `size_threshold`, the size above which a basket is large, affects only performance.
    """
    baskets = (
        basket_items
        if isinstance(basket_items, Baskets)
        else build_baskets(basket_items, size_threshold)
    )
    if baskets.large is None:
        pairs = _count(_generate_small_basket_pairs(baskets.small))
    else:
        pairs = _count_with_large_baskets(
            baskets.small, baskets.large, min_shared, size_threshold
        )
    return pairs.filter(f"shared >= {min_shared}")


def _count_with_large_baskets(
    small_baskets: DataFrame,
    large_basket_items: DataFrame,
    min_shared: int,
    tile_size: int,
) -> DataFrame:
    largest_first = [F.desc("size"), "basket"]
    deferred = materialize(
        top_per_group(
            large_basket_items, ["item"], largest_first, min_shared - 1
        ).select("basket", "item")
    )
    prefix_items = large_basket_items.join(deferred, ["basket", "item"], "anti")
    candidates = _count(
        _generate_small_basket_pairs(small_baskets).union(
            _generate_tiled_pairs(prefix_items, tile_size)
        )
    )
    return _add_deferred_counts(candidates, deferred, large_basket_items, min_shared)


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _generate_small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    """Generate all pairs in small baskets. Bounded basket size keeps output linear in the input."""
    exploded = small_baskets.selectExpr("items", "posexplode(items) AS (position, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, position + 2, size(items))) AS b"
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate the remaining large-basket pairs in square tiles, splitting baskets across tasks."""
    widths = basket_items.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS width")
    )
    items_with_width = skew_aware_join(basket_items, widths, ["basket"])
    tile_keys = ["basket", "x", "y"]

    def replicate(alias: str, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return items_with_width.selectExpr(
            "basket",
            f"item AS {alias}",
            f"pmod(xxhash64(item), width) AS {hashed_axis}",
            f"explode(sequence(0L, width - 1)) AS {replicated_axis}",
        ).repartition(get_shuffle_partitions(basket_items.sparkSession), *tile_keys)

    return (
        replicate("a", "x", "y")
        .join(replicate("b", "y", "x"), tile_keys)
        .filter("a < b")
        .select("a", "b")
    )


def _add_deferred_counts(
    candidates: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Add to each pair's count the baskets deferred for one item that also contain the other."""
    deferred_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    for item in "ab":
        deferred_baskets = deferred_by_item.selectExpr(
            f"item AS {item}", f"baskets AS aside_{item}"
        )
        candidates = skew_aware_join(candidates, deferred_baskets, [item], "left")
    # An item with no deferred baskets is in no large basket, which makes `unseen` null.
    viable_pairs = checkpoint(
        candidates.withColumn("unseen", F.array_union("aside_a", "aside_b")).filter(
            f"shared + coalesce(array_size(unseen), 0) >= {min_shared}"
        )
    )
    deferred_matches = (
        viable_pairs.selectExpr("a", "b", "aside_a", "explode(unseen) AS basket")
        .selectExpr(
            "a", "b", "basket", "if(array_contains(aside_a, basket), b, a) AS item"
        )
        .join(large_basket_items, ["basket", "item"], "semi")
        .selectExpr("a", "b", "1L AS shared")
    )
    partial_counts = union_all(
        [viable_pairs.select("a", "b", "shared"), deferred_matches]
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
