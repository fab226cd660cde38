"""Between flat and nested rows: listening histories, ranked lists and summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from earshot.operators.skew import with_grouped_windows, row_position


def nest_histories(
    rows: DataFrame, item: str = "item_id", weight: str = "weight"
) -> DataFrame:
    """Per user ``n_rows``, the sorted ``history`` of (item, weight) entries and the item ids alone.

    This is an export format: a whole history has to fit into one row. ``page_histories`` has no such limit.
    """
    history = sort_array(collect_list(struct(item, weight)))
    nested = rows.groupBy("user_id").agg(
        count("*").alias("n_rows"), history.alias("history")
    )
    return nested.withColumn(f"{item}s", col("history")[item])


def paginate_histories(
    rows: DataFrame, page_size: int, item: str = "item_id", weight: str = "weight"
) -> DataFrame:
    """The histories of ``nest_histories``, cut in order into rows of at most ``page_size``, from ``page_no`` 1."""
    numbered = with_grouped_windows(
        rows, ["user_id"], [item, weight], {"_position": row_position()}
    )
    pages = numbered.groupBy(
        "user_id", ceil(col("_position") / page_size).alias("page_no")
    )
    return pages.agg(sort_array(collect_list(struct(item, weight))).alias("history"))


def nest_ranked(
    rows: DataFrame, keys: Sequence[str], order: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Per key, a list of ``fields`` ascending by the column ``order``.

    A row whose order is null adds no entry, but still gives its key a row.
    """
    entry = when(col(order).isNotNull(), struct(order, struct(*fields).alias("entry")))
    return rows.groupBy(*keys).agg(sort_array(collect_list(entry))["entry"].alias(name))


def join_nested_lists(users: DataFrame, nested: DataFrame, name: str) -> DataFrame:
    """Give every row of ``users`` its list from ``nest_ranked``, or an empty one."""
    # Size estimates count a list as one entry, so a broadcast must be ruled out.
    return users.join(nested.hint("merge"), "user_id", "left").withColumn(
        name, coalesce(name, array())
    )


def aggregate_to_rows(table: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """One row for each struct of aggregates, from a single pass and even if the table is empty."""
    return table.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def unnest(rows: DataFrame, column: str, position: str) -> DataFrame:
    """One row per entry of a list of structs: the other columns, its ``position`` from 1, and its fields."""
    others = [name for name in rows.columns if name != column]
    entries = rows.select(*others, posexplode(column).alias("_place", "_entry"))
    return entries.select(*others, (col("_place") + 1).alias(position), "_entry.*")
