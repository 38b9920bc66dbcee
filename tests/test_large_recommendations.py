"""Tests for recommendations on data too large for a broadcast or the session's partition count."""

from datetime import date

from shoptally import session
from shoptally.insights.recommendations import Recommender
from shoptally.plans import learning
from tests.support.compare import collect_tuples
from tests.support.standard_runs import get_physical_plan


def test_best_seller_join_does_not_shuffle_customers(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    history_df = spark.range(20_000).selectExpr(
        "id div 10 AS usuario_id", "id AS producto_id", "id % 2 AS categoria_id"
    )
    recommendations_df = Recommender(history_df).personal(3)
    assert "hashpartitioning(place" not in get_physical_plan(recommendations_df)
    assert sorted(
        collect_tuples(recommendations_df, "usuario_id", "posicion", "producto_id")
    ) == [
        (customer_id, rank + 1, rank if customer_id else rank + 10)
        for customer_id in range(2_000)
        for rank in range(3)
    ]


def test_task_count_scales_with_purchase_volume(
    spark, folders, out, monkeypatch, many_partitions
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4_000)
    recommendations_df = learning.recommend_products(
        spark, folders["sample"], out, date(2025, 10, 23)
    )
    assert len(recommendations_df.inputFiles()) > session.get_shuffle_partitions(spark)
    assert recommendations_df.sparkSession is spark


def test_sized_session_inherits_parent_config(spark, configure):
    configure(
        {"spark.sql.session.timeZone": "UTC", "spark.sql.files.maxPartitionBytes": "1m"}
    )
    original_conf = spark.conf.getAll
    small_session, large_session = (
        session.create_sized_session(spark, n * session.ROWS_PER_TASK) for n in (0, 300)
    )
    assert session.get_shuffle_partitions(
        small_session
    ) == session.get_shuffle_partitions(spark)
    assert session.get_shuffle_partitions(large_session) == 300
    assert large_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert int(large_session.conf.get("spark.sql.files.maxPartitionBytes")) == 2**20
    assert spark.conf.getAll == original_conf
