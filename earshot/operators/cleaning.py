"""Filter, deduplicate and aggregate raw interactions into the rows, pairs and links used for training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.functions.batches import decompress_tables, coalesce_batches, pack_by_block
from earshot.operators.skew import hash_block_column, estimate_hot_keys, apply_per_block
from earshot.session import task_count

PAIR_COLUMNS = ["user_id", "item_id"]
INTERACTION_COLUMNS = ["user_id", "item_id", "weight"]

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000


class ValidationError(Exception):
    """Raised when a result violates an invariant that downstream steps rely on."""


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using predicates that push down to the Parquet scan."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_valid_rows(interactions: DataFrame) -> DataFrame:
    """Keep interactions with non-null ids and a positive weight, including duplicates."""
    return (
        drop_nulls(interactions, *PAIR_COLUMNS)
        .filter(col("weight") > 0)
        .select(*INTERACTION_COLUMNS)
    )


def clean_rows(interactions: DataFrame) -> DataFrame:
    """Return the distinct valid interactions. A pair keeps one row per distinct weight."""
    return filter_valid_rows(interactions).distinct()


def prepare_training_rows(interactions: DataFrame) -> DataFrame:
    """Return ``clean_rows`` in size-bounded partitions, so that aggregating by pair needs no second shuffle.

    Each batch is deduplicated before the shuffle, so that a heavily duplicated row does not cause skew.
    """
    valid_rows = filter_valid_rows(interactions)
    spark = interactions.sparkSession
    n_tasks = task_count(
        spark,
        interactions.count(),
        at_least=MIN_ROWS_PER_TASK,
        at_most=MAX_ROWS_PER_TASK,
    )
    return (
        valid_rows.mapInArrow(_deduplicate_batches, valid_rows.schema)
        .repartition(n_tasks, *PAIR_COLUMNS)
        .distinct()
    )


def prepare_training_pairs(interactions: DataFrame) -> DataFrame:
    """Return ``clean_pairs`` plus ``n``, each pair's cleaned row count, using one shuffle of compressed columns.

    Each user's pairs are contiguous and sorted, so they compress well and later per-user counts shuffle little.
    Only users that are hot keys are salted across blocks.
    """
    valid_rows = filter_valid_rows(interactions)
    spark = interactions.sparkSession
    n_blocks = task_count(
        spark,
        interactions.count(),
        at_least=MIN_ROWS_PER_TASK,
        at_most=MAX_ROWS_PER_TASK,
    )
    hot_user_ids = (
        estimate_hot_keys(valid_rows, ["user_id"])["user_id"].to_pylist()
        if n_blocks > 1
        else []
    )
    block = hash_block_column(
        n_blocks, "user_id", when(col("user_id").isin(hot_user_ids), col("item_id"))
    )
    weight_type = (
        sum_weights_by_pair(valid_rows).schema["weight"].dataType.simpleString()
    )
    typed_rows = valid_rows.select(
        *(col(name).cast("long") for name in PAIR_COLUMNS),
        col("weight").cast(weight_type),
        block,
    )
    packed_rows = typed_rows.mapInArrow(_deduplicate_and_pack, "block int, rows binary")
    pairs = apply_per_block(
        packed_rows,
        n_blocks,
        _collect_distinct_weights,
        f"user_id long, item_id long, weights array<{weight_type}>",
    )
    total_weight = aggregate(
        "weights",
        lit(0).cast(weight_type),
        lambda acc, weight: (acc + weight).cast(weight_type),
    )
    return pairs.select(
        *PAIR_COLUMNS,
        total_weight.alias("weight"),
        size("weights").cast("long").alias("n"),
    )


def sum_weights_by_pair(rows: DataFrame) -> DataFrame:
    """Sum the weights of each user-item pair."""
    return rows.groupBy(*PAIR_COLUMNS).agg(F.sum("weight").alias("weight"))


def clean_pairs(interactions: DataFrame) -> DataFrame:
    """Return one row per valid pair, dropping exact duplicates and summing the remaining weights."""
    return sum_weights_by_pair(clean_rows(interactions))


def distinct_links(rows: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs in which both ids are non-null."""
    return drop_nulls(rows, *PAIR_COLUMNS).select(*PAIR_COLUMNS).distinct()


def clean_links(interactions: DataFrame) -> DataFrame:
    """Return the distinct valid pairs without their weights, using a single shuffle."""
    return distinct_links(filter_valid_rows(interactions))


def distinct_ids(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``."""
    return drop_nulls(rows, column).select(column).distinct()


def consolidate(interactions: DataFrame) -> DataFrame:
    """Return ``clean_pairs`` with each pair's counts of valid rows (``n_rows``) and distinct weights (``n_counts``)."""
    duplicate_counts = (
        filter_valid_rows(interactions).groupBy(*INTERACTION_COLUMNS).count()
    )
    return duplicate_counts.groupBy(*PAIR_COLUMNS).agg(
        F.sum("weight").alias("weight"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_counts"),
    )


def example_per_key(rows: DataFrame, **keys: str) -> DataFrame:
    """Return one full example row and ``n_rows`` for every value of each key column, including null.

    ``keys`` maps a ``key_kind`` to its column. Unlike ``dropDuplicates``, the choice of row is deterministic.
    """
    key_structs = [
        struct(lit(kind).alias("key_kind"), col(key).alias("key_id"))
        for kind, key in keys.items()
    ]
    return (
        rows.select(inline(array(*key_structs)), struct(*rows.columns).alias("example"))
        .groupBy("key_kind", "key_id")
        .agg(count("*").alias("n_rows"), F.min("example").alias("example"))
        .select("key_kind", "key_id", "n_rows", "example.*")
    )


def normalize_weights(rows: DataFrame, max_weight: float | None = None) -> DataFrame:
    """Add ``max_weight``, by default the maximum weight in ``rows``, and ``label``, the weight divided by it."""
    if max_weight is None:
        max_weight_col = rows.agg(F.max("weight")).scalar()
    else:
        max_weight_col = lit(max_weight).cast(
            "long" if isinstance(max_weight, int) else "double"
        )
    return rows.withColumn("max_weight", max_weight_col).withColumn(
        "label", try_divide("weight", "max_weight")
    )


def aggregate_by_member(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per user and per item, with ``kind, id`` and any ``aggregates``. Scans the input twice."""
    users, items = (
        rows.groupBy(lit(kind).alias("kind"), col(f"{kind}_id").alias("id")).agg(
            *aggregates or [{}]
        )
        for kind in ("user", "item")
    )
    return users.union(items)


def select_members_by_kind(members: DataFrame, kind: str) -> DataFrame:
    """Filter ``members`` to users or items, renaming ``id`` to ``user_id`` or ``item_id``."""
    return (
        members.filter(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("id", f"{kind}_id")
    )


def count_members(rows: DataFrame) -> DataFrame:
    """Return one row with the exact distinct user and item counts. Null counts as a distinct value in each."""
    return aggregate_by_member(rows).selectExpr(
        "count_if(kind = 'user') AS n_users", "count_if(kind = 'item') AS n_items"
    )


def check_same_members(before: DataFrame, after: DataFrame) -> None:
    """Raise ``ValidationError`` if a cleaning step changed the number of distinct users or items."""
    counts_df = count_members(before).withColumn("is_after", lit(False))
    counts_df = counts_df.union(count_members(after).withColumn("is_after", lit(True)))
    counts = {row.is_after: (row.n_users, row.n_items) for row in counts_df.collect()}
    if counts[False] != counts[True]:
        raise ValidationError(
            f"Cleaning changed the numbers of (users, items) from {counts[False]} to {counts[True]}"
        )


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows, used to check whether saved results match their input."""
    n_rows, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_table(pa.table(batch)).to_batches()


def _deduplicate_table(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.schema.names, use_threads=False).aggregate([])


def _deduplicate_and_pack(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in map(_deduplicate_table, coalesce_batches(batches, MAX_ROWS_PER_TASK)):
        rows = rows.take(np.argsort(rows["user_id"].to_numpy()))
        yield pack_by_block(rows.select(INTERACTION_COLUMNS), rows["block"].to_numpy())


def _collect_distinct_weights(block: pa.Table) -> pa.Table:
    rows = _deduplicate_table(decompress_tables(block["rows"].to_pylist())).sort_by(
        [(name, "ascending") for name in INTERACTION_COLUMNS]
    )
    user_ids, item_ids = (rows[name].to_numpy() for name in PAIR_COLUMNS)
    pair_offsets = np.flatnonzero(
        np.append(
            True, (user_ids[1:] != user_ids[:-1]) | (item_ids[1:] != item_ids[:-1])
        )
    )
    weights = pa.ListArray.from_arrays(
        np.append(pair_offsets, len(rows)).astype(np.int32),
        rows["weight"].combine_chunks(),
    )
    return (
        rows.select(PAIR_COLUMNS).take(pair_offsets).append_column("weights", weights)
    )
