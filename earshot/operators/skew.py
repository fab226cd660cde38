"""Joins, rankings and window aggregates that stay parallel under data skew."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from earshot.session import group_limit, shuffle_partitions
from earshot.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of keys treated as hot, which bounds the broadcast size. Any other key then holds at
# most 1/10,000 of the rows and takes the regular code path, which gives the same result.
MAX_HOT_KEYS = 10_000
SAMPLE_PER_HOT_KEY = 100

# Maximum number of rows from each side in one tile of a many-to-many join.
TILE_SIDE = 500

# Maximum number of copies generated from one row in a single chunk.
EXPLODE_CHUNK_SIZE = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions, but only if both sides come directly from a shuffle and no later step reuses their
    partitioning. A null-safe comparison partitions by an expression of the join key rather than the key
    itself, so these conditions hold even next to an aggregation on the same key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
    )
    keys_not_null = reduce(operator.and_, [col(key).isNotNull() for key in keys])
    return df.join(
        lookup_df.filter(keys_not_null).withColumnsRenamed(aliases), condition, how
    ).drop(*aliases.values())


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner many-to-many join of distinct rows, salting hot keys into tiles that run in parallel.

    AQE cannot handle this skew, because the groups become large only after the join. Both inputs are
    read twice.
    """
    spark = left.sparkSession
    tile_side = min(TILE_SIDE, group_limit(spark))
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    n_tiles = col("_rows") * col("_columns")
    hot_keys = (
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if("_left") / tile_side).alias("_rows"),
            ceil(count_if(~col("_left")) / tile_side).alias("_columns"),
        )
        .filter(n_tiles > 1)
        .orderBy(n_tiles.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    # Force a sort-merge join: size estimates miss join fan-out and the replication below, so a broadcast is unsafe.
    if not hot_keys.num_rows:
        return left.join(right.hint("merge"), list(on))
    hot_keys_df = broadcast(spark.createDataFrame(hot_keys))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(hot_keys_df, list(on), "left").fillna(
            1, ["_rows", "_columns"]
        )
        salt = pmod(xxhash64(*df.columns), col(f"{salt_col}s")).alias(salt_col)
        replicated = with_grid.select(
            *df.columns,
            salt,
            explode(expr(f"sequence(0, {replica_col}s - 1)")).alias(replica_col),
        )
        return replicated.repartition(shuffle_partitions(spark), *on, "_row", "_column")

    right_tiles = assign_tiles(right, "_column", "_row").hint("merge")
    return (
        assign_tiles(left, "_row", "_column")
        .join(right_tiles, [*on, "_row", "_column"])
        .drop("_row", "_column")
    )


def replicate_rows(df: DataFrame, n: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n`` times (``n`` >= 1) and number the copies from 1 in ``index_col``.

    Large counts are split into chunks, which are repartitioned across tasks before being exploded.
    """
    spark = df.sparkSession
    chunk_size = min(EXPLODE_CHUNK_SIZE, group_limit(spark))
    chunks = df.select(
        "*", n.alias("_n"), explode(sequence(lit(1), n, lit(chunk_size))).alias("_from")
    )
    indices = sequence("_from", least("_n", col("_from") + (chunk_size - 1)))
    repartitioned = chunks.repartition(shuffle_partitions(spark), *df.columns, "_from")
    return repartitioned.select(*df.columns, explode(indices).alias(index_col))


def hash_block_column(n_blocks: int, *cols: Column | str) -> Column:
    """Build a ``block`` column for ``apply_per_block``. The hash ignores nulls, so a salt can target hot keys only."""
    return pmod(xxhash64(*cols), lit(n_blocks)).cast("int").alias("block")


def apply_per_block(
    df: DataFrame, n_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``. Blocks are assigned to tasks round-robin to balance the load."""
    spark = df.sparkSession
    n_tasks = min(
        n_blocks,
        4 * max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return (
        df.repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: func(block), schema)
    )


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    If ``k`` is within the window group limit threshold, Spark applies the limit per task before the shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(col("rank") <= k)
    ranked = with_grouped_windows(df, keys, order, {"rank": row_position()})
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Return up to ``MAX_HOT_KEYS`` keys whose groups are too large for one task."""
    hot_key_counts = (
        df.groupBy(*keys).count().filter(col("count") > group_limit(df.sparkSession))
    )
    return (
        hot_key_counts.orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys)
        .toArrow()
    )


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Approximate ``find_hot_keys`` from a sample, for partitioning. Includes keys above half the group limit."""
    limit = group_limit(df.sparkSession)
    fraction = min(1.0, SAMPLE_PER_HOT_KEY / limit)
    hot_key_counts = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .filter(col("count") > fraction * limit / 2)
    )
    return (
        hot_key_counts.orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys)
        .toArrow()
    )


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per slice of a group and then combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def running_sum(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the cumulative sum of a non-null value, including the current row."""
    return WindowAggregate(
        value, F.sum, lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0))
    )


def running_min(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the cumulative minimum, including the current row and ignoring nulls."""
    return WindowAggregate(value, F.min, least)


def group_sum(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the sum over the row's entire group."""
    return WindowAggregate(
        value,
        F.sum,
        lambda slice_sum, total: coalesce(total, slice_sum),
        whole_group=True,
    )


def row_position() -> WindowAggregate:
    """Return an aggregate for the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(lit(1))


def with_grouped_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, WindowAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns, using ``with_sliced_windows`` for hot keys and a regular window for the rest.

    Keys must not be null, and ``order`` must have no ties. Detecting hot keys takes an extra pass, so
    ``df`` is materialized first, unless ``sized_by`` provides a cheaper DataFrame whose groups are at
    least as large.
    """
    if sized_by is None:
        df = sized_by = materialize(df)
    window = Window.partitionBy(*keys).orderBy(*order)
    columns = {
        name: _apply_window_aggregate(window, agg) for name, agg in aggregates.items()
    }
    hot_keys = find_hot_keys(sized_by, keys)
    if not hot_keys.num_rows:
        return df.withColumns(columns)
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    regular_df = df.join(hot_keys_df, list(keys), "anti").withColumns(columns)
    skewed_df = with_sliced_windows(
        df.join(hot_keys_df, list(keys), "semi"), keys, order, aggregates
    )
    return regular_df.unionByName(skewed_df).select(*df.columns, *aggregates)


def with_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add window columns for groups of any size, or for the whole DataFrame if ``keys`` is empty.

    Rows are range-partitioned into ordered slices. Each slice is windowed independently and then combined
    with the subtotals of the preceding slices. A group has at most one slice per shuffle partition.
    """
    n_slices = shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize the slices to keep them identical across both reads.
    range_partitioned = df.repartitionByRange(*keys, *order)
    sliced = materialize(
        range_partitioned.withColumns(
            {"_slice": spark_partition_id(), "_all": lit(True)}
        )
    )
    group_keys = list(keys) or ["_all"]
    cross_slice_window = Window.partitionBy(*group_keys).orderBy("_slice")
    slice_window = Window.partitionBy(*group_keys, "_slice").orderBy(*order)
    subtotals, carry_columns, columns = [], {}, {}
    for name, agg in aggregates.items():
        carry_name = f"_carried_{name}"
        frame_end = Window.unboundedFollowing if agg.whole_group else -1
        subtotals.append(agg.aggregate(agg.value).alias(carry_name))
        carry_columns[carry_name] = agg.aggregate(carry_name).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        columns[name] = agg.combine(
            _apply_window_aggregate(slice_window, agg), col(carry_name)
        )
    slices_per_group = count("*").over(Window.partitionBy(*group_keys))
    slice_totals = (
        sliced.groupBy(*group_keys, "_slice")
        .agg(*subtotals)
        .withColumns({**carry_columns, "_pieces": slices_per_group})
    )
    # Only groups that span a slice boundary need a correction, so at most two rows per slice are broadcast.
    corrections = broadcast(slice_totals.filter("_pieces > 1"))
    with_corrections = sliced.repartitionById(n_slices, "_slice").join(
        corrections, [*group_keys, "_slice"], "left"
    )
    return with_corrections.withColumns(columns).select(*df.columns, *aggregates)


def _apply_window_aggregate(window: WindowSpec, agg: WindowAggregate) -> Column:
    frame_end = Window.unboundedFollowing if agg.whole_group else Window.currentRow
    return agg.aggregate(agg.value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
