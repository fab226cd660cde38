"""Parquet table readers and column mappings between the music service and the generic operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "user_scrobbles": "user_id bigint, artist_id bigint, scrobbles bigint",
    "artist_catalog": "artist_id bigint, artist_name string",
    "scrobble_lines": LINES_SCHEMA,
    "artist_lines": LINES_SCHEMA,
    "plays": "play_id bigint, user_id bigint, artist_id bigint, played_at timestamp, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, artist_id bigint, requested_at timestamp",
    "imported_histories": (
        "import_id bigint, user_id bigint, history array<struct<artist_id: bigint, scrobbles: bigint>>"
    ),
    "artist_changes": (
        "change_id bigint, artist_id bigint, change_type string, artist_name string, changed_at timestamp"
    ),
}

# Maps the music service's column names to the generic names used by the operators.
GENERIC_NAMES = {
    "artist_id": "item_id",
    "artist_ids": "item_ids",
    "artist_name": "item_name",
    "n_artists": "n_items",
    "n_cold_artist": "n_cold_item",
    "n_listeners": "audience",
    "scrobbles": "weight",
    "max_scrobbles": "max_weight",
    "total_scrobbles": "total_weight",
    "scrobble_share_up_to": "weight_share_up_to",
}


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project ``df`` to an operator schema. ``mapping`` maps output names to columns or SQL expressions."""
    return df.select(*(expr(source).alias(name) for name, source in mapping.items()))


def small_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records. Missing fields are null; extra fields are ignored."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def to_item_columns(df: DataFrame) -> DataFrame:
    """Rename the music service's columns to the generic names used by the operators."""
    return df.withColumnsRenamed(GENERIC_NAMES)


def to_artist_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Map generic column names and ``kind`` values to the music service's, and select ``columns`` if given."""
    df = df.withColumnsRenamed(
        {
            generic_name: source_name
            for source_name, generic_name in GENERIC_NAMES.items()
        }
    )
    if "kind" in df.columns:
        df = df.replace("item", "artist", "kind")
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of ``NAME.parquet`` tables. Table-specific methods return generic column names."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its original column names, applying its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def counts(self) -> DataFrame:
        """Read the raw snapshot of play counts: ``user_id, item_id, weight``."""
        return to_item_columns(self.read("user_scrobbles"))

    def catalog(self) -> DataFrame:
        """Read the raw catalog: ``item_id, item_name``."""
        return to_item_columns(self.read("artist_catalog"))

    def plays(self) -> DataFrame:
        """Read post-snapshot plays, delivered at least once: ``play_id, user_id, item_id, played_at, received_at``."""
        return to_item_columns(self.read("plays"))

    def requests(self) -> DataFrame:
        """Read score requests for user-item pairs: ``request_id, user_id, item_id, requested_at``."""
        return to_item_columns(self.read("score_requests"))

    def catalog_changes(self) -> DataFrame:
        """Read the catalog change log: ``change_id, item_id, change_type, item_name, changed_at``."""
        return to_item_columns(self.read("artist_changes"))
