"""Mix data sources according to target weights, with exact word budgets.

Each document gets a pseudorandom sort key by hashing its id. The key space is split into equal
ranges so that a source of any size can be sorted in parallel. Per-range totals and running sums
within each range give every document its word offset in its source. Each source's budget is then
filled with full epochs plus a final partial epoch that meets it exactly. Uses only built-in Spark
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import save, word_count
from shoptally.operators.ordered import compute_running_totals
from shoptally.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = compute_running_totals(
        sources, [F.asc_nulls_last("source")], rank=F.lit(1)
    ).rows
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weight_cycle])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

    All quantities are in words. The total budget is `share` times the corpus word count, split
    across sources by `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed to the other sources by weight. For each source,
    `taken` sums to the target rounded to a whole word.

    Null is treated as a regular source. Sources without a positive weight get no budget. Null text
    has size 0. Rows with duplicate or null ids each count as a separate document.
    """
    doc_sizes = save(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    return _allocate_budget(
        doc_sizes, F.col("size"), weights, share, max_epochs, seed
    ).select("row.doc_id", "size", "source_size", "target", "taken", "row.source")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per sampled `epoch` (0, 1, ...).

    The document that exhausts a source's budget is truncated after the last budgeted word. Documents
    with no words are never sampled. An existing `epoch` column in `docs` is overwritten.
    """
    plan = _allocate_budget(
        docs, word_count(F.col("text")), weights, share, max_epochs, seed
    )
    epoch_rows = plan.filter("taken > 0").withColumn(
        "epoch", F.expr("explode(sequence(0L, (taken - 1) DIV size))")
    )
    remaining_words = F.expr("taken - epoch * size")
    truncated_text = F.regexp_substr(
        F.col("row.text"), F.format_string(r"^(?:\s*+\S++){%d}+", remaining_words)
    )
    text = F.when(remaining_words < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    output_row = F.col("row").withField("text", text).withField("epoch", F.col("epoch"))
    return epoch_rows.select(output_row.alias("row")).select("row.*")


def _allocate_budget(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return each input row as a `row` struct with its `size`, `source_size`, `target` and `taken`."""
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    keyed = docs.select(
        F.struct("*").alias("row"),
        _source_join_key().alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - range_bits))

    range_sizes = save(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    )
    source_sizes = range_sizes.groupBy("source").agg(
        F.sum("range_size").alias("source_size")
    )
    range_start = _exclusive_running_sum("range_size", ["source"], ["range"])
    range_offsets = range_sizes.withColumn("range_start", range_start).join(
        _compute_targets(source_sizes, weights, share, max_epochs), "source"
    )

    offset_in_range = _exclusive_running_sum(
        "size", ["source", "range"], ["key", "row.doc_id", "size"]
    )
    taken_sql = """
        CASE WHEN size = 0 THEN 0 ELSE
            size * (budget DIV source_size) + least(size, greatest(0, budget % source_size - start))
        END"""
    return (
        keyed.join(range_offsets, ["source", "range"])
        .withColumn("start", F.col("range_start") + offset_in_range)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("taken", F.expr(taken_sql))
    )


def _compute_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: min(cap, weight * a common scale factor).

    Sources reach their caps in order of cap / weight. For any source, assuming that only the
    preceding sources are capped gives a lower bound on the scale factor. The largest bound is exact.
    """
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_join_key().alias("source")
    )
    weighted_sources = save(
        source_sizes.join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
    ).withColumn("cap", F.expr(f"if(weight IS NULL, 0, {max_epochs} * source_size)"))
    running_totals, grand_totals = compute_running_totals(
        weighted_sources,
        [F.expr("cap / weight").desc(), "source"],
        open_cap=F.col("cap"),
        open_weight=F.col("weight"),
        words=F.col("source_size"),
    )
    remaining_budget = share * grand_totals["words"] - (
        grand_totals["open_cap"] - F.col("open_cap")
    )
    scale_factor = (
        running_totals.agg(
            F.max(F.try_divide(remaining_budget, "open_weight"))
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), scale_factor * F.col("weight"))
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _source_join_key() -> Column:
    """Build a non-null join key from `source` so that equi-joins also match the null source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
