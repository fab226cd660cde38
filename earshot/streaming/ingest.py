"""Incremental ingestion of play-count CSV files."""

from pyspark.sql import DataFrame

from earshot.operators.cleaning import INTERACTION_COLUMNS, filter_valid_rows
from earshot.sources.csv_exports import SCROBBLES, parse_records
from earshot.sources.tables import to_item_columns
from earshot.streaming.job import StreamJob


def parse_valid_counts(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming play-count CSV lines into typed rows, dropping malformed and invalid ones."""
    return filter_valid_rows(
        to_item_columns(parse_records(lines, SCROBBLES).filter("is_well_formed"))
    )


class CountIngest(StreamJob):
    """Maintains a deduplicated table of the rows streamed from ``parse_valid_counts``."""

    orders = {"counts": "user_id"}

    def update(self, batch: DataFrame) -> dict[str, DataFrame]:
        # Filter the stored table by the batch's keys first to avoid shuffling it when the batch is small.
        existing_counts = self.stored("counts", keys=batch, like=batch)
        return {
            "counts": batch.distinct().join(
                existing_counts, INTERACTION_COLUMNS, "anti"
            )
        }

    def result(self) -> DataFrame:
        """Return ``user_id, item_id, weight``."""
        return self.store.read("counts")
