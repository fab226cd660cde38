"""Streaming monitors for new users, cold-start rates and score request outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from earshot.functions.clock import utc_hour
from earshot.operators.candidates import (
    COVERAGE_CLASSES,
    get_known_members,
    attribute_plays_to_requests,
    with_coverage,
)
from earshot.operators.cleaning import PAIR_COLUMNS, drop_nulls, select_members_by_kind
from earshot.operators.increments import newest, summed
from earshot.operators.skew import lookup_join, top_k
from earshot.operators.splits import MIN_ROWS_FOR_HOLDOUT
from earshot.streaming.job import PlayJob, StreamJob

COVERAGE_COUNTS = [f"n_{name}" for name in COVERAGE_CLASSES]


def _merge_first_plays(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_COLUMNS).agg(
        F.min("received_at").alias("received_at"), F.sum("n_plays").alias("n_plays")
    )


class NewUsers(PlayJob):
    """Tracks users missing from the training ``snapshot`` and when each had enough items for a holdout split."""

    merges = {"discoveries": _merge_first_plays, "users": newest("user_id")}
    orders = {"discoveries": "user_id", "known_users": "user_id"}

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame):
        super().__init__(spark, path)
        if "known_users" not in self.store:
            self.store.commit(
                replace={
                    "known_users": select_members_by_kind(
                        get_known_members(snapshot), "user"
                    )
                }
            )

    def countable(self, plays: DataFrame) -> DataFrame:
        return lookup_join(
            super().countable(plays),
            self.stored("known_users", plays.select("user_id")),
            "user_id",
            "anti",
        )

    def absorb(self, plays: DataFrame) -> dict[str, DataFrame]:
        first_plays = _merge_first_plays(plays.withColumn("n_plays", lit(1)))
        history = self.touched("discoveries", first_plays, ["user_id"])
        earliest = top_k(
            history, ["user_id"], ["received_at", "item_id"], MIN_ROWS_FOR_HOLDOUT
        )
        ready_users = earliest.filter(col("rank") == MIN_ROWS_FOR_HOLDOUT).selectExpr(
            "user_id", "received_at AS ready_at"
        )
        totals = history.groupBy("user_id").agg(
            F.min("received_at").alias("first_seen_at"),
            F.sum("n_plays").alias("n_plays"),
            count("*").alias("n_items"),
        )
        return {
            "discoveries": first_plays,
            "users": self.edition(totals.join(ready_users, "user_id", "left")),
        }

    def result(self) -> DataFrame:
        """Return ``user_id, first_seen_at, n_plays, n_items, ready_at``."""
        return self.store.read("users").drop("edition")


class ColdStartRate(StreamJob):
    """Counts the score requests that a model trained on ``snapshot`` must drop, by UTC hour and reason."""

    merges = {"hours": summed(["hour_start"], "n_requests", *COVERAGE_COUNTS)}

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame):
        super().__init__(spark, path)
        if "known" not in self.store:
            self.store.commit(replace={"known": get_known_members(snapshot)})

    def update(self, batch: DataFrame) -> dict[str, DataFrame]:
        counts = [
            count_if(col("coverage") == name).alias(f"n_{name}")
            for name in COVERAGE_CLASSES
        ]
        by_hour = with_coverage(batch, self.store.read("known")).groupBy(
            utc_hour("requested_at").alias("hour_start")
        )
        return {"hours": by_hour.agg(count("*").alias("n_requests"), *counts)}

    def result(self) -> DataFrame:
        """Return ``hour_start, n_requests``, one count per coverage class, and ``drop_share``."""
        return self.store.read("hours").withColumn(
            "drop_share", expr("(n_requests - n_scorable) / n_requests")
        )


class RequestOutcomes(StreamJob):
    """Tracks which requested user-item pairs were played within ``hours``, regardless of arrival order.

    The job consumes ``combine(requests, plays)``. A stream-stream outer join would require watermarks and
    drop late plays, so each micro-batch instead recomputes outcomes for only the affected pairs.
    """

    merges = {"plays": lambda rows: rows.distinct(), "outcomes": newest("request_id")}
    orders = {"plays": "user_id", "outcomes": "user_id"}

    def __init__(self, spark: SparkSession, path: str, hours: int = 24):
        super().__init__(spark, path)
        self._hours = hours

    @staticmethod
    def combine(requests: DataFrame, plays: DataFrame) -> DataFrame:
        """Union the request and play streams so that a single checkpoint tracks both."""
        valid_plays = drop_nulls(plays, *PAIR_COLUMNS, "played_at").drop("received_at")
        return drop_nulls(requests, *PAIR_COLUMNS).unionByName(
            valid_plays, allowMissingColumns=True
        )

    def update(self, batch: DataFrame) -> dict[str, DataFrame]:
        requests = drop_nulls(batch, "request_id").select(
            "request_id", *PAIR_COLUMNS, "requested_at"
        )
        plays = (
            drop_nulls(batch, "play_id")
            .select("play_id", *PAIR_COLUMNS, "played_at")
            .distinct()
        )
        stored_outcomes = self.stored(
            "outcomes", plays.select(*PAIR_COLUMNS), like=requests
        )
        stored_plays = self.stored("plays", batch.select(*PAIR_COLUMNS), like=plays)
        affected_requests = requests.union(
            stored_outcomes.select(*requests.columns)
        ).distinct()
        outcomes = attribute_plays_to_requests(
            affected_requests, plays.union(stored_plays).distinct(), self._hours
        )
        return {"plays": plays, "outcomes": self.edition(outcomes)}

    def result(self) -> DataFrame:
        """Return ``request_id, user_id, item_id, n_plays, first_played_at``."""
        return self.store.read("outcomes").drop("requested_at", "edition")
