"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptally.operators.claims import find_losing_claims
from shoptally.operators.components import connected_components
from shoptally.operators.inspection import fingerprint, verify_fanout, verify_grain
from shoptally.operators.joins import skew_aware_join
from shoptally.operators.key_ranges import prune_by_id_ranges, range_start
from shoptally.operators.ordered import (
    expand_ranges,
    with_row_numbers,
    compute_running_totals,
    collapse_consecutive_runs,
)
from shoptally.operators.page_rank import ConvergenceError, page_rank
from shoptally.operators.pairs import find_frequent_pairs
from shoptally.operators.quantiles import with_quantile_scores
from shoptally.operators.ranking import top_per_group
from shoptally.session import create_local_df
from tests.support.compare import collect_tuples
from tests.support.graphs import exact_page_rank

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def dice():
    return random.Random(11)


def test_running_totals_accumulate_across_partitions(spark, dice):
    rows = [
        (dice.choice([0, 0, n]), n, Decimal(dice.randint(-500, 900)) / 100)
        for n in range(400)
    ]
    df = create_local_df(spark, rows, "rank int, id int, amount decimal(12,2)")
    order_by = [F.desc("rank"), "id"]
    totals_df, grand_totals = compute_running_totals(
        df, order_by, place=F.lit(1), so_far=F.col("amount")
    )

    rows.sort(key=lambda row: (-row[0], row[1]))
    expected_sums = list(accumulate(row[2] for row in rows))
    assert sorted(collect_tuples(totals_df, "place", "id", "so_far")) == [
        (row_number, row[1], total)
        for row_number, (row, total) in enumerate(zip(rows, expected_sums), 1)
    ]
    assert grand_totals == {"place": 400, "so_far": expected_sums[-1]}


@pytest.mark.parametrize("change_odds", [0, 0.004, 0.05, 0.9])
def test_collapses_consecutive_runs_when_key_spans_partitions(spark, dice, change_odds):
    events, value = [], "a"
    for tiebreaker in range(900):
        value = dice.choice("abc") if dice.random() < change_odds else value
        events.append(
            (
                dice.choice([5, 5, 5, 6, dice.randrange(12)]),
                tiebreaker // 200,
                tiebreaker,
                value,
            )
        )
    df = create_local_df(spark, events + events[:50], "k int, t int, tie int, v string")

    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        starts = [
            next(run) for _, run in groupby(key_events, key=lambda event: event[3])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n, s[3], s[1], end) for n, (s, end) in enumerate(zip(starts, ends), 1)
        ]
    assert (
        sorted(collect_tuples(collapse_consecutive_runs(df, "k", "v", "t", "tie")))
        == expected
    )


def test_expand_ranges_distributes_long_range_across_partitions(spark):
    ranges_df = create_local_df(
        spark, [(1, 5, 50_000), (2, 3, 3), (3, 4, 3)], "k int, lo long, hi long"
    )
    expanded_df = expand_ranges(ranges_df, "lo", "hi", "n").withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_tuples(expanded_df)
    assert sorted(row[:2] for row in actual) == [
        *((1, n) for n in range(5, 50_001)),
        (2, 3),
    ]
    assert len({partition_id for key, _, partition_id in actual if key == 1}) > 3


@pytest.mark.parametrize("size", [1, 4, 333])
def test_quantile_scores(spark, dice, size):
    rows = [
        (dice.choice([7, dice.randrange(20)]), dice.randrange(10**6))
        for _ in range(size)
    ]
    scored_df = with_quantile_scores(
        create_local_df(spark, rows, "x int, y int"), 5, sx="x", sy="-y"
    )

    def expected_score(ranks_lower):
        return 1 + 5 * sum(map(ranks_lower, rows)) // size

    assert sorted(collect_tuples(scored_df)) == sorted(
        (
            x,
            y,
            expected_score(lambda r, x=x: r[0] < x),
            expected_score(lambda r, y=y: r[1] > y),
        )
        for x, y in rows
    )


@pytest.mark.parametrize("n", [2, 1200])
def test_top_per_group(spark, n):
    df = spark.range(0, 6000, 1, 4).selectExpr("id % 2 AS k", "id")
    top_df = top_per_group(df, ["k"], [F.desc("id")], n)
    assert sorted(collect_tuples(top_df, "k", "posicion", "id")) == [
        (k, rank, 6000 + k - 2 * rank) for k in (0, 1) for rank in range(1, n + 1)
    ]


def assert_conflicts_resolved_in_order(spark, claims, **options):
    claimed_keys, conflicts_by_batch = set(), {}
    for batch, batch_claims in groupby(sorted(claims), key=lambda claim: claim[0]):
        keys = {key for _, key in batch_claims}
        if keys & claimed_keys:
            conflicts_by_batch[batch] = keys & claimed_keys
        else:
            claimed_keys |= keys
    actual = collect_tuples(
        find_losing_claims(
            create_local_df(spark, claims, "batch long, key string"), **options
        )
    )
    assert sorted(batch for batch, _ in actual) == sorted(conflicts_by_batch)
    assert all(key in conflicts_by_batch[batch] for batch, key in actual)


def test_resolves_randomly_overlapping_claims(spark, dice):
    claims = {
        (dice.randrange(300), str(dice.choice([0, *range(250)]))) for _ in range(700)
    }
    assert_conflicts_resolved_in_order(spark, claims)


@pytest.mark.parametrize("chain_step", [1501, 100_000])
def test_resolves_long_conflict_chain(spark, chain_step):
    claims = [
        (2**60 + batch, str(batch + offset))
        for batch in range(1500)
        for offset in (0, 1)
    ]
    assert_conflicts_resolved_in_order(spark, claims, chain_step=chain_step)


@pytest.mark.parametrize(
    "large, min_shared", [(100, 3), (8, 3), (2, 3), (8, 1), (8, 5)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, dice, large, min_shared
):
    sizes = [dice.randint(1, 6) for _ in range(80)] + [9, 12, 12, 25, 40, 55]
    baskets = [sorted(dice.sample(range(60), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, rows, "basket long, item long"), min_shared, large
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert sorted(collect_tuples(pairs_df)) == sorted(
        (*p, n) for p, n in counts.items() if n >= min_shared
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    """Enumerating every pair in the large baskets would produce ten billion rows."""
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = create_local_df(
        spark, [(2, 10), (2, 20), (3, 10), (3, -1)], "basket long, item long"
    )
    assert collect_tuples(find_frequent_pairs(large_df.union(small_df), 3)) == [
        (10, 20, 3)
    ]


def test_connected_components_of_chains_stars_and_pairs(spark, dice):
    chain = dice.sample(range(1000, 1300), 300)
    components = {
        tuple(chain): list(zip(chain, chain[1:])),
        tuple(range(50)): [(49, leaf) for leaf in range(49)],
        (-7, 2**40): [(2**40, -7)],
        (70, 71, 72): [(70, 71), (71, 72), (70, 72)],
    }
    edges_df = create_local_df(
        spark,
        [edge for edges in components.values() for edge in edges],
        "a long, b long",
    )
    assert sorted(collect_tuples(connected_components(edges_df))) == sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("links_per_shard", [7, 1000])
def test_page_rank_matches_exact_solution(spark, dice, links_per_shard):
    star = [(0, leaf, dice.randint(3, 900)) for leaf in range(1, 40)]
    chain = [(node, node + 1, dice.randint(3, 9)) for node in range(100, 130)]
    edges_df = create_local_df(spark, star + chain, "a long, b long, weight long")
    actual = sorted(
        collect_tuples(page_rank(edges_df, links_per_shard=links_per_shard))
    )
    expected = exact_page_rank(star + chain)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-7
    )


def test_page_rank_raises_when_not_converged(spark):
    edges_df = create_local_df(
        spark, [(1, 2, 5), (2, 3, 1)], "a long, b long, weight long"
    )
    with pytest.raises(ConvergenceError):
        page_rank(edges_df, max_steps=1)


def test_verify_grain_treats_null_as_key_value(spark):
    report_df = create_local_df(
        spark, [(1, None), (1, None), (None, 1)], "a int, b int"
    )
    assert collect_tuples(verify_grain(report_df, ["a", "b"])) == [(3, 2, False)]


def test_fanout_ignores_orphans_and_childless_parents(spark):
    child_df = create_local_df(
        spark, [(1,), (1,), (2,), (9,), (9,), (9,)], "parent long"
    )
    assert collect_tuples(verify_fanout(spark.range(4), child_df, "parent")) == [
        (3, 2, 2, True)
    ]


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    tables = [[("x", None), ("", "")], [("", ""), ("x", None)], [(None, "x"), ("", "")]]
    original, reordered, null_swapped = (
        collect_tuples(fingerprint(create_local_df(spark, rows, "a string, b string")))
        for rows in tables
    )
    assert original == reordered != null_swapped


def test_skew_aware_join_matches_keys_of_different_numeric_types(spark):
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "id int, name string"
    )
    assert collect_tuples(skew_aware_join(spark.range(3), lookup_df, ["id"])) == [
        (1, "one")
    ]


def test_row_numbers_are_contiguous_across_partitions(spark, dice):
    keys = dice.sample(range(10_000), 500)
    numbered_df = with_row_numbers(
        create_local_df(spark, zip(keys), "k long"), ["k"], "n", after=2**40
    )
    assert sorted(collect_tuples(numbered_df, "n", "k")) == list(
        enumerate(sorted(keys), 2**40 + 1)
    )


def test_range_start_returns_last_boundary_at_or_below_key(spark):
    starts_df = spark.range(-1, 12).select(range_start(F.col("id"), [0, 3, 4, 9, 10]))
    assert [start for (start,) in collect_tuples(starts_df)] == [
        0,
        0,
        0,
        0,
        3,
        4,
        4,
        4,
        4,
        4,
        9,
        10,
        10,
    ]


@pytest.mark.parametrize(
    "max_ranges, expected",
    [(64, [5, 6, 9, 500, 503, 990]), (3, [5, 6, 7, 8, 9, 500, 501, 502, 503, 990])],
)
def test_prune_by_id_ranges_splits_at_largest_gaps(spark, max_ranges, expected):
    keys_df = create_local_df(spark, zip([990, 5, 6, 6, 9, None, 500, 503]), "k long")
    pruned_df = prune_by_id_ranges(spark.range(1000), keys_df, "k", max_ranges)
    assert sorted(collect_tuples(pruned_df)) == list(zip(expected))


def test_resolves_independent_conflict_chains_in_parallel(spark):
    claims = [
        (n, f"{n % 100}/{n // 100 + offset}") for n in range(3000) for offset in (0, 1)
    ]
    assert_conflicts_resolved_in_order(spark, claims, chain_step=60)
