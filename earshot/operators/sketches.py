"""Approximate aggregations based on bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from earshot.functions.clock import utc_date
from earshot.operators.cleaning import PAIR_COLUMNS, drop_nulls
from earshot.operators.nesting import aggregate_to_rows

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes at most 16 KB.
REGISTER_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_cardinalities(
    df: DataFrame, metrics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each named column set, count the rows with no nulls in it and estimate their distinct values."""
    aggregations = []
    for metric, columns in metrics.items():
        row_hash = when(
            expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)),
            xxhash64(*columns),
        )
        estimate = hll_sketch_estimate(hll_sketch_agg(row_hash, REGISTER_BITS))
        aggregations.append(
            struct(
                lit(metric).alias("metric"),
                count(row_hash).alias("n_rows"),
                estimate.alias("estimate"),
            )
        )
    return aggregate_to_rows(df, aggregations)


def weight_quantiles(
    df: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return approximate weight quantiles per item, along with the exact ``n_rows`` and ``max_weight``."""
    estimates = percentile_approx("weight", list(quantiles.values()), QUANTILE_ACCURACY)
    return df.groupBy("item_id").agg(
        count("*").alias("n_rows"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        F.max("weight").alias("max_weight"),
    )


def daily_audience_sketches(plays: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of listeners per item and UTC date of ``received_at``."""
    return (
        drop_nulls(plays, *PAIR_COLUMNS)
        .groupBy("item_id", utc_date("received_at").alias("play_date"))
        .agg(hll_sketch_agg("user_id", REGISTER_BITS).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by item and day. The union is idempotent, so duplicate sketches have no effect."""
    return sketches.groupBy("item_id", "play_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def rolling_audience(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct ``listeners`` over a trailing window of ``days``, for each item and day with a sketch."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("item_id", date_add("play_date", "age").alias("play_date"))
        .agg(
            count("*").cast("int").alias("n_active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )
