"""Tests for the physical plan properties that jobs need in order to scale."""

import pytest
from pyspark.sql import DataFrameWriter

from earshot.plans import jobs
from tests.support import final_plan

# Cross joins, nested loop joins and row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "name",
    [
        "train_and_recommend",
        "sample_negatives",
        "popularity_top_k",
        "co_listened_artists",
    ],
)
def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, odd_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(final_plan(jobs()[name](spark, odd_dir)))
    assert len(plans) > 1
    assert not [node for plan in plans for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_cleaning_filters_are_pushed_down_to_scan(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(jobs()["consolidate_pairs"](spark, small_dir))
    assert all(
        predicate in plan
        for predicate in (
            "IsNotNull(user_id)",
            "IsNotNull(artist_id)",
            "GreaterThan(scrobbles,0)",
        )
    )


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = final_plan(jobs()["purchase_interactions"](spark, small_dir))
    assert (
        "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint,l_quantity:double>"
        in plan
    )
