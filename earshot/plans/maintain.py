"""Jobs that incrementally update the stored counts and catalog. Rerunning a job on its output is idempotent."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.increments import StoredCatalog, StoredCounts, cut_by_time
from earshot.sources.scratch import output_folder
from earshot.sources.tables import Tables, to_artist_columns


def merge_plays_into_scrobbles(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Initialize the stored counts from the snapshot and merge plays in batches, counting each exactly once."""
    tables = Tables(spark, data_dir)
    counts = StoredCounts(spark, output_folder(spark, "counts", output))
    counts.initialize(tables.counts())
    for batch in cut_by_time(tables.plays(), "received_at", n_batches):
        counts.merge(batch)
    return to_artist_columns(counts.read())


def apply_artist_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Initialize the stored catalog and apply upserts and deletes in batches, keeping each artist's latest change."""
    tables = Tables(spark, data_dir)
    catalog = StoredCatalog(spark, output_folder(spark, "catalog", output))
    catalog.initialize(tables.catalog())
    for batch in cut_by_time(tables.catalog_changes(), "changed_at", n_batches):
        catalog.merge(batch)
    return to_artist_columns(catalog.read())
