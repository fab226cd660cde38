"""Customer orders as implicit feedback: customers are users, parts are items, quantities are weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from earshot.functions.vectors import is_finite
from earshot.operators.skew import lookup_join
from earshot.sources.tables import project


def purchase_pairs(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines by ``user_id, item_id``, with total quantity ``weight`` and line count ``n_lines``."""
    lines = project(
        order_lines,
        {
            "order_id": "l_orderkey",
            "item_id": "l_partkey",
            "weight": "double(l_quantity)",
        },
    )
    order_customers = project(
        orders, {"order_id": "o_orderkey", "user_id": "o_custkey"}
    )
    valid_lines = lines.filter(
        col("item_id").isNotNull() & (col("weight") > 0) & is_finite(col("weight"))
    )
    return (
        lookup_join(
            valid_lines, order_customers.filter(col("user_id").isNotNull()), "order_id"
        )
        .groupBy("user_id", "item_id")
        .agg(F.sum("weight").alias("weight"), count("*").alias("n_lines"))
    )


def part_catalog(parts: DataFrame) -> DataFrame:
    """Map the parts table to the catalog schema: ``item_id, item_name``."""
    return project(parts, {"item_id": "p_partkey", "item_name": "p_name"})
