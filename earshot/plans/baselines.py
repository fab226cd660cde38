"""Baseline recommendation jobs that need no trained model: popularity and item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from earshot.models.popularity import (
    PopularityModel,
    cross_join_chart,
    top_users,
    trending_items,
)
from earshot.operators.catalog import attach_names
from earshot.operators.cleaning import (
    clean_links,
    clean_pairs,
    clean_rows,
    distinct_ids,
    distinct_links,
    filter_valid_rows,
)
from earshot.operators.neighbors import item_neighbors, recommend_from_neighbors
from earshot.operators.nesting import nest_ranked
from earshot.operators.skew import top_k
from earshot.sources.scratch import materialize
from earshot.sources.tables import Tables, to_artist_columns


def popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist by its share of all clean scrobbles."""
    items = PopularityModel.fit_pairs(
        clean_pairs(Tables(spark, data_dir).counts())
    ).items
    return to_artist_columns(items.withColumn("weight", col("weight").cast("long")))


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request by its artist's popularity, with 0 for unknown artists."""
    tables = Tables(spark, data_dir)
    baseline = PopularityModel.fit(clean_rows(tables.counts()))
    return to_artist_columns(baseline.transform(tables.requests().drop("requested_at")))


def popularity_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend the ``k`` most played artists to every user, including artist names."""
    tables = Tables(spark, data_dir)
    chart = PopularityModel.fit(clean_rows(tables.counts())).chart(k)
    users = distinct_ids(filter_valid_rows(tables.counts()), "user_id")
    recommendations = cross_join_chart(
        users, attach_names(chart, tables.catalog(), keep_unlisted=True)
    )
    return to_artist_columns(
        recommendations, "user_id", "rank", "artist_id", "artist_name", "score"
    )


def popularity_unseen_top_k(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend to each user the ``k`` most popular artists that they have not played."""
    pairs = materialize(clean_pairs(Tables(spark, data_dir).counts()))
    return to_artist_columns(PopularityModel.fit(pairs).recommend_unseen(pairs, k))


def rank_named_candidates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each user's requested catalog artists by popularity, and nest the top ``k`` with their names."""
    tables = Tables(spark, data_dir)
    candidates = attach_names(
        materialize(distinct_links(tables.requests())),
        tables.catalog(),
        keep_unlisted=False,
    )
    scored = PopularityModel.fit(clean_rows(tables.counts())).transform(candidates)
    top_candidates = to_artist_columns(
        top_k(scored, ["user_id"], [desc("score"), "item_id"], k)
    )
    ranked_lists = nest_ranked(
        top_candidates,
        ["user_id"],
        "rank",
        ["artist_id", "artist_name", "score"],
        "ranked",
    )
    return (
        candidates.groupBy("user_id")
        .agg(count("*").alias("n_candidates"))
        .join(ranked_lists, "user_id")
    )


def trending_artists(
    spark: SparkSession, data_dir: str, half_life_days: float = 7.0
) -> DataFrame:
    """Score artists by their share of time-decayed plays, where a play's weight halves every ``half_life_days``."""
    trending = trending_items(Tables(spark, data_dir).plays(), half_life_days)
    return trending.items.withColumnRenamed("item_id", "artist_id")


def artist_top_listeners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each artist's top ``k`` listeners with their share of its scrobbles."""
    return to_artist_columns(
        top_users(clean_pairs(Tables(spark, data_dir).counts()), k)
    )


def co_listened_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each artist's ``k`` nearest neighbours by audience overlap."""
    return to_artist_columns(
        item_neighbors(clean_links(Tables(spark, data_dir).counts()), k)
    )


def neighbor_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend unplayed artists from the nearest neighbours of the artists each user has played."""
    links = materialize(clean_links(Tables(spark, data_dir).counts()))
    return to_artist_columns(recommend_from_neighbors(links, item_neighbors(links), k))
