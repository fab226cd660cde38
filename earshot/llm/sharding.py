"""Stratified sharding that preserves the corpus's source mixture in every shard by proportional interleaving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from earshot.llm.frames import row_struct
from earshot.operators.skew import group_sum, with_sliced_windows, row_position
from earshot.sources.scratch import release, settled


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    stratum: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (the consecutive, zero-based position in the shard) to every row.

    Rows in each stratum are shuffled by a seeded hash of ``key`` and spaced evenly over [0, 1) by rank.
    All rows are then sorted by that fraction and split into shards whose sizes differ by at most one,
    so every shard, and every contiguous range within it, preserves the overall stratum proportions.
    Both rankings use sliced windows, so strata can be arbitrarily large.

    Null is a valid stratum and key. Rows with duplicate keys are all kept and get adjacent ranks in
    arbitrary order. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    hashed_df = settled(
        df.select(
            row_struct(df, "shard", "slot").alias("row"),
            struct(stratum).alias("stratum"),
            xxhash64(lit(seed), *key).alias("draw"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    window_exprs = {"rank": row_position(), "n": group_sum(lit(1))}
    # Give each stratum its own offset; otherwise all single-row strata would land in the middle shard.
    stratum_offset = (pmod(xxhash64(lit(seed), "stratum"), lit(2**32)) + 0.5) / 2**32
    ranked_df = with_sliced_windows(
        hashed_df, ["stratum"], ["draw", "copy"], window_exprs
    )
    fractions_df = settled(
        ranked_df.select(
            "row",
            "stratum",
            ((col("rank") - stratum_offset) / col("n")).alias("fraction"),
        )
    )
    interleaved_df = with_sliced_windows(
        fractions_df, [], ["fraction", "stratum"], window_exprs
    )
    release(hashed_df, fractions_df)
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"(rank - 1) * {n_shards} div n")
    )
    slot = expr(f"rank - 1 - (shard * n + {n_shards - 1}) div {n_shards}")
    return sharded_df.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
