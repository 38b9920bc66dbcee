"""Top-N selection, overall or per group, without sending a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(df: DataFrame, n: int, metric: str, tiebreaker: str) -> DataFrame:
    """Return the top `n` rows, ordered by `metric` descending, then `tiebreaker` ascending."""
    return df.orderBy(F.desc(metric), tiebreaker).limit(n)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "posicion",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    `order_by` must be a total order. Spark applies the limit in every task before the shuffle, so
    each task emits at most `n` rows of a skewed group. If `n` is too large for that optimisation,
    a salted pass applies the limit first.
    """

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = limit_per_group(salted, [*group_by, "_salt"]).drop("_salt")
    return limit_per_group(df, group_by)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to `order_by`."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")
