"""Streaming jobs that compute overall and daily item popularity from play events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from earshot.functions.clock import MICROS_PER_HOUR, micros_between, utc_date
from earshot.models.popularity import PopularityModel, item_weights
from earshot.operators.catalog import attach_names
from earshot.operators.cleaning import clean_rows, drop_nulls
from earshot.operators.increments import newest, summed
from earshot.operators.skew import top_k
from earshot.streaming.job import PlayJob


class LivePopularity(PlayJob):
    """Maintains the popularity baseline, starting from an interaction ``snapshot`` and adding 1 per play."""

    merges = {"totals": summed(["item_id"], "n_plays", "weight")}

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame):
        super().__init__(spark, path)
        if "totals" not in self.store:
            initial_totals = item_weights(clean_rows(snapshot)).selectExpr(
                "item_id", "0L AS n_plays", "weight"
            )
            self.store.commit(replace={"totals": initial_totals})

    def absorb(self, plays: DataFrame) -> dict[str, DataFrame]:
        return {
            "totals": plays.groupBy("item_id").agg(
                count("*").alias("n_plays"), count("*").alias("weight")
            )
        }

    def model(self) -> PopularityModel:
        """Build the popularity model from the current totals."""
        return PopularityModel.from_totals(self.store.read("totals"))

    def result(self) -> DataFrame:
        """Return ``item_id, n_plays, weight, score``."""
        return self.model().items


class DailyChart(PlayJob):
    """Maintains the top ``k`` items by play count per UTC day, republishing a day's chart when it gets new plays.

    A play is on time if it was received within ``max_lateness_hours`` after it was played. Lateness depends
    only on the play's two timestamps, not on stream progress, so a replay produces the same charts.
    """

    merges = {
        "listening": summed(["play_date", "item_id", "user_id"], "n_plays"),
        "charts": newest("play_date"),
    }
    partitions = {"charts": "play_date"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: DataFrame,
        k: int = 10,
        max_lateness_hours: int = 48,
    ):
        super().__init__(spark, path)
        self._catalog = catalog
        self._k = k
        self._hours_late = max_lateness_hours

    def countable(self, plays: DataFrame) -> DataFrame:
        delay = micros_between("played_at", "received_at")
        return drop_nulls(plays, "item_id").filter(
            delay.between(0, self._hours_late * MICROS_PER_HOUR)
        )

    def absorb(self, plays: DataFrame) -> dict[str, DataFrame]:
        dated_plays = plays.withColumn("play_date", utc_date("played_at"))
        play_counts = dated_plays.groupBy("play_date", "item_id", "user_id").agg(
            count("*").alias("n_plays")
        )
        # Filter on the batch's date range so the scan can skip files for other dates.
        min_date, max_date = dated_plays.agg(
            F.min("play_date"), F.max("play_date")
        ).first()
        totals = (
            self.touched("listening", play_counts, ["play_date"])
            .filter(col("play_date").between(min_date, max_date))
            .groupBy("play_date", "item_id")
            .agg(F.sum("n_plays").alias("n_plays"), count("user_id").alias("audience"))
        )
        charts = top_k(totals, ["play_date"], [desc("n_plays"), "item_id"], self._k)
        return {
            "listening": play_counts,
            "charts": self.edition(
                attach_names(charts, self._catalog, keep_unlisted=True)
            ),
        }

    def result(self) -> DataFrame:
        """Return ``play_date, rank, item_id, item_name, n_plays, audience``."""
        return self.store.read("charts").select(
            "play_date", "rank", "item_id", "item_name", "n_plays", "audience"
        )
