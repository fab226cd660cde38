"""Tests for joins, rankings and running totals on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from earshot.operators.skew import (
    replicate_rows,
    group_sum,
    lookup_join,
    with_grouped_windows,
    with_sliced_windows,
    row_position,
    running_min,
    running_sum,
    tiled_join,
    top_k,
)
from earshot.session import GROUP_LIMIT_SETTING
from tests.support import SPLIT_SMALL_GROUPS, final_plan, collect_sorted_rows


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key", "xxhash64(id) AS at"
    )


@pytest.mark.usefixtures("either_grouping")
def test_grouped_windows_match_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(50)]),
            at,
            rng.randrange(9),
            rng.choice([None, at % 13]),
        )
        for at in range(300)
    ]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0]].append(row)
    expected = []
    for group in groups.values():
        running_sums = list(accumulate(row[2] for row in group))
        for position, row in enumerate(group, start=1):
            min_so_far = min(
                (
                    window_row[3]
                    for window_row in group[:position]
                    if window_row[3] is not None
                ),
                default=None,
            )
            expected.append(
                (
                    *row,
                    position,
                    running_sums[position - 1],
                    min_so_far,
                    running_sums[-1],
                )
            )
    measures = {
        "place": row_position(),
        "sum": running_sum("n"),
        "min": running_min("x"),
        "all": group_sum("n"),
    }
    df = spark.createDataFrame(rows, "key long, at long, n long, x long")
    assert collect_sorted_rows(
        with_grouped_windows(df, ["key"], [desc("at")], measures)
    ) == sorted(expected)


def test_grouped_windows_split_hot_key_across_tasks(lopsided, configure):
    configure(
        {
            GROUP_LIMIT_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        largest_task_share(
            with_grouped_windows(lopsided, ["key"], ["at"], {"place": row_position()})
        )
        < 0.2
    )


def test_global_row_numbering_avoids_single_partition(lopsided, configure):
    configure(SPLIT_SMALL_GROUPS)
    numbered_df = with_sliced_windows(lopsided, [], ["at"], {"place": row_position()})
    assert [
        row.place for row in sorted(numbered_df.collect(), key=lambda row: row.at)
    ] == list(range(1, 40_001))
    assert "SinglePartition" not in final_plan(numbered_df)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(0, "zero"), (1, "one"), (1, "one")]),
        ("left", [(0, "zero"), (1, "one"), (1, "one"), (2, None), (None, None)]),
        ("semi", [(0,), (1,), (1,)]),
        ("anti", [(2,), (None,)]),
    ],
)
def test_lookup_join_never_matches_null_keys(spark, how, expected):
    df = spark.createDataFrame([(0,), (1,), (1,), (2,), (None,)], "key long")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (1, "one"), (None, "nothing")], "key long, name string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key", how)) == expected


def test_lookup_join_allows_aqe_skew_join_between_aggregations_on_join_key(
    lopsided, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), "key", "left")
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max(col("at") % col("count")))
    )


def test_top_k_applies_group_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in final_plan(top_k(lopsided, ["key"], ["at"], 3))


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_returns_first_k_rows_in_sort_order(lopsided, configure, k):
    configure({GROUP_LIMIT_SETTING: "1000"})
    top_k_df = (
        top_k(lopsided, ["key"], ["at"], k).filter("key = 0").select("rank", "at")
    )
    assert collect_sorted_rows(top_k_df) == list(
        enumerate(
            sorted(row.at for row in lopsided.filter("key = 0").collect())[:k], start=1
        )
    )


def test_tiled_join_matches_inner_join_and_splits_hot_key(spark, configure):
    configure({GROUP_LIMIT_SETTING: "20"})
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id AS a")
    right_df = spark.range(200).selectExpr("if(id < 150, 0, id % 9) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.usefixtures("either_grouping")
def test_replicate_rows_numbers_every_copy(spark):
    df = spark.createDataFrame([(1,), (7,), (8,), (30,)], "n long")
    expected = [(n, copy) for n in (1, 7, 8, 30) for copy in range(1, n + 1)]
    assert collect_sorted_rows(replicate_rows(df, col("n"), "copy")) == expected
