"""Jobs that clean, reshape and split the data for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from earshot.functions.randomness import DEFAULT_SEED
from earshot.operators import cleaning
from earshot.operators.candidates import drop_cold, drop_seen, get_known_members
from earshot.operators.catalog import attach_names, enrich
from earshot.operators.cleaning import PAIR_COLUMNS, clean_rows
from earshot.operators.indexing import dense_index
from earshot.operators.negatives import NegativeSampler
from earshot.operators.nesting import nest_histories, paginate_histories, unnest
from earshot.operators.skew import lookup_join
from earshot.operators.splits import split_at_random, split_by_discovery
from earshot.session import run_concurrently
from earshot.sources.purchases import part_catalog, purchase_pairs
from earshot.sources.scratch import materialize
from earshot.sources.tables import Tables, to_artist_columns


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the counts and join artist names, validating that no user or artist was dropped."""
    tables = Tables(spark, data_dir)
    enriched = materialize(enrich(tables.counts(), tables.catalog()))
    cleaning.check_same_members(tables.counts(), enriched)
    return to_artist_columns(enriched)


def consolidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the counts to one row per user and artist, reporting which pairs had duplicates."""
    return to_artist_columns(cleaning.consolidate(Tables(spark, data_dir).counts()))


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to users, played artists and catalog artists, each in id order."""
    tables = Tables(spark, data_dir)
    catalog_ids = cleaning.distinct_ids(tables.catalog(), "item_id").selectExpr(
        "'candidate' AS kind", "item_id AS id"
    )
    return to_artist_columns(
        dense_index(
            get_known_members(tables.counts()).union(catalog_ids), "id", within=["kind"]
        )
    )


def purchase_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert customer orders to (user, item, weight) interactions with item names."""
    tables = Tables(spark, data_dir)
    pairs = purchase_pairs(tables.read("orders"), tables.read("lineitem"))
    return attach_names(pairs, part_catalog(tables.read("part")), keep_unlisted=True)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's artists and play counts into one nested row."""
    return nest_histories(
        to_artist_columns(clean_rows(Tables(spark, data_dir).counts())),
        "artist_id",
        "scrobbles",
    )


def user_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each user's full history into nested rows, so row size stays bounded for very large accounts."""
    return paginate_histories(
        to_artist_columns(clean_rows(Tables(spark, data_dir).counts())),
        page_size,
        "artist_id",
        "scrobbles",
    )


def explode_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the imported listening histories into one row per entry."""
    entries = unnest(
        Tables(spark, data_dir).read("imported_histories"), "history", "entry_no"
    )
    return entries.select("import_id", "entry_no", "user_id", "artist_id", "scrobbles")


def normalize_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the cleaned counts by the global maximum to produce the label for RMSE."""
    counts = Tables(spark, data_dir).counts()
    # Duplicates do not affect the maximum, so there is no need to deduplicate first.
    max_weight = cleaning.filter_valid_rows(counts).agg(F.max("weight")).first()[0]
    return to_artist_columns(cleaning.normalize_weights(clean_rows(counts), max_weight))


def split_per_user(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split each user's cleaned rows into train, dev and test sets (about 90/5/5)."""
    split_df = split_at_random(Tables(spark, data_dir).counts(), seed)
    return to_artist_columns(
        split_df,
        "user_id",
        "artist_id",
        "scrobbles",
        "split",
        "n_train",
        "n_dev",
        "n_test",
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's artists chronologically by first play, holding out the most recent for evaluation."""
    split_df = split_by_discovery(Tables(spark, data_dir).plays())
    return to_artist_columns(
        split_df, "user_id", "artist_id", "n_plays", "first_played_at", "split"
    )


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the requests whose user and artist both appear in the cleaned counts."""
    tables = Tables(spark, data_dir)
    return to_artist_columns(
        drop_cold(
            tables.requests().drop("requested_at"), get_known_members(tables.counts())
        )
    )


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested user-artist pairs that have no plays, with their request counts."""
    tables = Tables(spark, data_dir)
    request_counts = (
        cleaning.drop_nulls(tables.requests(), *PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("n_requests"))
    )
    return to_artist_columns(
        drop_seen(request_counts, cleaning.filter_valid_rows(tables.counts()))
    )


def sample_negatives(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each cleaned row, sample one catalog artist that the user has not played, without replacement."""
    tables = Tables(spark, data_dir)
    positives, sampler = run_concurrently(
        spark,
        [
            lambda: materialize(clean_rows(tables.counts())),
            lambda: NegativeSampler(tables.catalog(), seed),
        ],
    )
    user_counts = (
        positives.groupBy("user_id")
        .agg(count("*").alias("n_positives"))
        .join(sampler.count_eligible(positives), "user_id")
    )
    return to_artist_columns(
        lookup_join(
            sampler.draw(positives, seen=positives), user_counts, "user_id", "left"
        )
    )
