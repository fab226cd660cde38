"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    expr,
    forall,
    lit,
    sqrt,
    transform,
    when,
)


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two array columns, unrolled so that Spark can use code generation."""
    return expr(
        " + ".join(
            f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(dim)
        )
    )


def squared_norm(vector: Column | str) -> Column:
    """Compute the squared L2 norm of an array column."""
    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def is_finite(number: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_valid_vector(vector: Column | str) -> Column:
    """Check that an array is non-empty and contains only finite values."""
    return (array_size(vector) > 0) & forall(vector, is_finite)


def l2_normalize(df: DataFrame, column: str) -> DataFrame:
    """Scale an array column to unit L2 norm. Zero vectors remain zero."""
    norm = col("_length")
    normalized = transform(column, lambda x: when(norm > 0, x / norm).otherwise(0.0))
    return (
        df.withColumn("_length", sqrt(squared_norm(column)))
        .withColumn(column, normalized)
        .drop("_length")
    )
