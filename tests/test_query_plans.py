"""Test the physical plan properties that let queries scale to large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally import Shop
from shoptally.operators.joins import skew_aware_join
from shoptally.plans.layouts import write_bucketed_tables
from shoptally.reports import customers, products
from shoptally.standard import TODAY
from tests.support.compare import collect_tuples
from tests.support.standard_runs import QUERIES, get_physical_plan


@pytest.fixture
def shop(spark, folders):
    return Shop.read(spark, folders["sample"])


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("data_set", ["sample"])
def test_no_cross_join_python_udf_or_unpartitioned_window(standard, query, data_set):
    plan = "\n".join(standard.plans(query))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\w+#\d+L? (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    "query", ["sales_report_run", "reset_and_seed", "stream_top_products"]
)
@pytest.mark.parametrize("data_set", ["sample"])
def test_captures_intermediate_plans_of_jobs_and_streams(standard, query, data_set):
    assert any(
        "Join" in plan and "orden_id" in plan for plan in standard.plans(query)[:-1]
    )


def test_top_n_report_prunes_filters_and_aggregates_before_join(shop, nothing_is_small):
    plan = get_physical_plan(products.top_products_by_revenue(shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "struct<orden_id:bigint,producto_id:bigint,subtotal:decimal(12,2)>" in plan
    assert "Not(EqualTo(status,cancelado))" in plan
    assert re.search(r"Exchange hashpartitioning\(producto_id.*\n.*partial_sum", plan)
    assert "Broadcast" not in plan


def test_date_predicate_is_pushed_down_to_scan(shop):
    assert "GreaterThanOrEqual(created_at," in get_physical_plan(
        customers.inactive_customers(shop, TODAY)
    )


def test_top_per_group_applies_limit_before_shuffle(shop):
    plan = get_physical_plan(products.top_products_per_category(shop))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_skew_aware_join_distributes_hot_key_unlike_plain_join(
    spark, configure, nothing_is_small, many_partitions
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    skewed_df = spark.range(0, 90_000, 1, 10).selectExpr(
        "id", "if(id % 3 > 0, 0, id % 1000) AS k"
    )
    counts_df = skewed_df.groupBy("k").count()

    def get_max_partition_rows(joined_df: DataFrame) -> int:
        partition_counts_df = (
            joined_df.where("id >= -count").groupBy(F.spark_partition_id()).count()
        )
        return max(row_count for _, row_count in collect_tuples(partition_counts_df))

    assert get_max_partition_rows(skewed_df.join(counts_df, "k")) >= 60_000
    assert get_max_partition_rows(skew_aware_join(skewed_df, counts_df, ["k"])) < 15_000


def test_bucketed_tables_join_lines_to_orders_without_a_shuffle(
    spark, shop, folders, out, nothing_is_small
):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{out}'")
    write_bucketed_tables(spark, folders["sample"], "bucketed", buckets=4)
    report_df = products.top_products_by_revenue(Shop.from_catalog(spark, "bucketed"))
    assert collect_tuples(report_df) == collect_tuples(
        products.top_products_by_revenue(shop)
    )
    assert "hashpartitioning(orden_id" in get_physical_plan(
        products.top_products_by_revenue(shop)
    )
    assert "hashpartitioning(orden_id" not in get_physical_plan(report_df)
