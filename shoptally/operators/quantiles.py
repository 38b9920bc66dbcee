"""Exact quantile scoring without ranking individual rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.ordered import compute_running_totals
from shoptally.scratch import checkpoint, save_with_count


def with_quantile_scores(df: DataFrame, levels: int, **metrics: str) -> DataFrame:
    """Add a score from 1 to `levels` for each metric, a non-null numeric SQL expression.

    A row scores `1 + floor(levels * W / N)`, where `W` of the `N` rows have a strictly lower
    value, so ties get the same score. This is equivalent to counting the quantile boundaries
    below its value. The boundaries come from cumulative counts over one histogram of all metrics.
    """
    df, row_count = save_with_count(checkpoint, df)
    metrics_sql = ", ".join(metrics.values())
    histogram = (
        df.selectExpr(f"posexplode(array({metrics_sql})) AS (metric, value)")
        .groupBy("metric", "value")
        .count()
    )
    cumulative = compute_running_totals(
        histogram, ["metric", "value"], reached=F.col("count")
    ).rows

    boundaries, scores = [], []
    for index, (name, metric) in enumerate(metrics.items()):
        score_terms = ["1"]
        for level in range(1, levels):
            # The cumulative count does not reset between metrics; each adds `row_count` rows.
            reaches_quantile = (
                f"reached * {levels} >= {(index * levels + level) * row_count}"
            )
            boundaries.append(
                f"min(if(metric = {index} AND {reaches_quantile}, value, NULL))"
            )
            score_terms.append(f"int({metric} > _boundaries[{len(boundaries) - 1}])")
        scores.append(f"{' + '.join(score_terms)} AS {name}")
    boundary_values = cumulative.selectExpr(f"array({', '.join(boundaries)})").scalar()
    return df.withColumn("_boundaries", boundary_values).selectExpr(
        *df.columns, *scores
    )
