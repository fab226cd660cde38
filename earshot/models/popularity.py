"""Popularity baselines that need no training: most-played items, trending items and top users per item."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from earshot.functions.clock import MICROS_PER_DAY, micros_between, utc_date
from earshot.operators.candidates import drop_seen
from earshot.operators.cleaning import drop_nulls
from earshot.operators.nesting import unnest
from earshot.operators.skew import (
    replicate_rows,
    lookup_join,
    with_sliced_windows,
    row_position,
    top_k,
)
from earshot.sources.scratch import materialize

# Extra chart positions fetched beyond k, enough for nearly every user to get k unseen items.
CHART_RESERVE = 250


def share_of_total(totals: DataFrame, column: str) -> Column:
    """Return ``column`` as a fraction of its sum over ``totals``, or null if that sum is 0."""
    return try_divide(column, totals.agg(F.sum(col(column).cast("double"))).scalar())


def item_weights(interactions: DataFrame) -> DataFrame:
    """Return the total ``weight`` of each item."""
    return interactions.groupBy("item_id").agg(F.sum("weight").alias("weight"))


def sum_weight_without_overflow(df: DataFrame) -> Column:
    """Return an aggregate that sums ``weight``, casting integers to decimal to stay exact and avoid overflow."""
    is_integral = isinstance(df.schema["weight"].dataType, IntegralType)
    return F.sum(
        col("weight").cast("decimal(28, 0)") if is_integral else "weight"
    ).alias("weight")


def join_item_scores(
    pairs: DataFrame, items: DataFrame, column: str, output_col: str = "score"
) -> DataFrame:
    """Join ``column`` of ``items`` onto each pair as ``output_col``, using 0 for null and unknown items."""
    scored = lookup_join(
        pairs, items.select("item_id", col(column).alias(output_col)), "item_id", "left"
    )
    return scored.withColumn(output_col, coalesce(output_col, lit(0)))


@dataclass(frozen=True)
class PopularityModel:
    """Non-personalized model scoring items by share of total weight. ``items`` has ``item_id, weight, score``."""

    items: DataFrame

    @classmethod
    def fit(cls, interactions: DataFrame) -> "PopularityModel":
        """Fit on interactions by summing all weights per item."""
        return cls.from_totals(
            interactions.groupBy("item_id").agg(
                sum_weight_without_overflow(interactions)
            )
        )

    @classmethod
    def fit_pairs(cls, pairs: DataFrame) -> "PopularityModel":
        """Fit on unique user-item pairs, also recording each item's user count as ``audience``."""
        totals = pairs.groupBy("item_id").agg(
            sum_weight_without_overflow(pairs), count("*").alias("audience")
        )
        return cls.from_totals(totals)

    @classmethod
    def from_totals(cls, totals: DataFrame) -> "PopularityModel":
        """Build a model from one row per item with its total ``weight``. Other columns are preserved."""
        totals = materialize(totals)
        return cls(totals.withColumn("score", share_of_total(totals, "weight")))

    def transform(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score to each pair. No pairs are dropped: unknown items score 0."""
        return join_item_scores(pairs, self.items, "score", output_col)

    def chart(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` items by weight as ``rank, item_id, score``, breaking ties by smaller id."""
        top_items = self.items.orderBy(desc("weight"), "item_id").limit(k)
        entry = struct(
            (-col("weight")).alias("order"), struct("item_id", "score").alias("entry")
        )
        return unnest(
            top_items.agg(sort_array(collect_list(entry))["entry"].alias("chart")),
            "chart",
            "rank",
        )

    def recommend_unseen(self, seen_pairs: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unseen items for each user in ``seen_pairs`` as ``user_id, rank, item_id, score``.

        Most users are served from the head of the chart, which only shuffles the positions they have seen.
        Users who have seen nearly all of the head fall back to the full ranking.
        """
        seen_pairs = materialize(seen_pairs)
        head = materialize(
            self.chart(k + CHART_RESERVE).withColumnRenamed("rank", "place")
        )
        n_head = head.count()
        seen_positions = (
            lookup_join(seen_pairs, head.select("item_id", "place"), "item_id", "left")
            .groupBy("user_id")
            .agg(count("*").alias("n_seen"), collect_list("place").alias("held"))
        )
        candidates = sequence(lit(1), least(size("held") + k, lit(max(n_head, 1))))
        users = materialize(
            seen_positions.select(
                "user_id",
                "n_seen",
                F.slice(array_except(candidates, "held"), 1, k).alias("free"),
            )
        )
        is_served = (size("free") == k) | lit(n_head < k + CHART_RESERVE)
        positions = users.filter(is_served).select(
            "user_id", posexplode("free").alias("rank", "place")
        )
        recs = lookup_join(positions, head, "place").selectExpr(
            "user_id", "rank + 1 AS rank", "item_id", "score"
        )
        fallback_users = users.filter(~is_served)
        return (
            recs
            if fallback_users.isEmpty()
            else recs.unionByName(self._beyond_head(fallback_users, seen_pairs, k))
        )

    def _beyond_head(
        self, users: DataFrame, seen_pairs: DataFrame, k: int
    ) -> DataFrame:
        """Recommend from the full ranking. The top ``n_seen + k`` positions suffice to find ``k`` unseen items."""
        ranking = with_sliced_windows(
            self.items, [], [desc("weight"), "item_id"], {"place": row_position()}
        )
        positions = replicate_rows(
            users.select("user_id", "n_seen"), col("n_seen") + k, "place"
        )
        unseen = drop_seen(
            lookup_join(
                positions,
                ranking.select("place", "item_id", "score").hint("merge"),
                "place",
            ),
            seen_pairs,
        )
        return top_k(unseen, ["user_id"], ["place"], k).select(
            "user_id", "rank", "item_id", "score"
        )


def cross_join_chart(users: DataFrame, chart: DataFrame) -> DataFrame:
    """Cross join users with a small ``chart``."""
    entries = chart.agg(collect_list(struct(*chart.columns))).scalar()
    return users.withColumn("_chart", entries).select(*users.columns, inline("_chart"))


def top_users(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` users by weight with their ``share`` of its total, breaking ties by smaller id."""
    top_pairs = top_k(pairs, ["item_id"], [desc("weight"), "user_id"], k)
    totals = item_weights(pairs).withColumnRenamed("weight", "total")
    share = (col("weight") / col("total")).alias("share")
    return top_pairs.join(totals, "item_id").select(
        "item_id", "rank", "user_id", "weight", share
    )


def trending_items(plays: DataFrame, half_life_days: float = 7.0) -> PopularityModel:
    """Build a popularity model in which play weights halve every ``half_life_days`` before the latest ``received_at``.

    Plays with ``played_at`` later than ``received_at`` indicate clock skew and are dropped.
    """
    now = plays.agg(F.max("received_at")).scalar()
    valid_plays = drop_nulls(plays, "item_id").filter(
        col("played_at") <= col("received_at")
    )
    half_lives = micros_between("played_at", now) / (half_life_days * MICROS_PER_DAY)
    return PopularityModel.from_totals(
        valid_plays.select("play_id", "item_id", "played_at")
        .distinct()
        .withColumn("weight", F.pow(lit(0.5), half_lives))
        .groupBy("item_id")
        .agg(count("*").alias("n_plays"), F.sum("weight").alias("weight"))
    )


def backtest_charts(plays: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For each UTC date of ``received_at``, count the plays of the top ``k`` items from the preceding ``days`` days."""
    daily_counts = (
        drop_nulls(plays, "item_id")
        .groupBy(utc_date("received_at").alias("play_date"), "item_id")
        .agg(count_distinct("play_id").alias("n_plays"))
    )
    is_today = col("age") == 0
    rolling_counts = materialize(
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(date_add("play_date", "age").alias("play_date"), "item_id")
        .agg(
            F.sum(when(is_today, col("n_plays"))).alias("n_today"),
            F.sum(when(~is_today, col("n_plays"))).alias("n_before"),
        )
    )
    chart_hits = (
        top_k(
            drop_nulls(rolling_counts, "n_before"),
            ["play_date"],
            [desc("n_before"), "item_id"],
            k,
        )
        .groupBy("play_date")
        .agg(F.max("rank").alias("chart_size"), F.sum("n_today").alias("n_hits"))
    )
    return (
        drop_nulls(rolling_counts, "n_today")
        .groupBy("play_date")
        .agg(F.sum("n_today").alias("n_plays"))
        .join(chart_hits, "play_date", "left")
        .fillna(0, ["chart_size", "n_hits"])
        .selectExpr(
            "play_date",
            "chart_size",
            "n_plays",
            "n_hits",
            "n_hits / n_plays AS hit_share",
        )
    )
