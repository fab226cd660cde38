"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct


def text_column(name: str = "text") -> Column:
    """Cast a text column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column to a 64-bit integer."""
    return col(name).cast("long").alias(name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a struct, so they cannot collide with an operator's own columns."""
    return struct(
        *(
            col(f"`{name.replace('`', '``')}`")
            for name in df.columns
            if name.lower() not in exclude
        )
    )
