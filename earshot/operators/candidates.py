"""Filter and label candidate pairs by training coverage, interaction history and subsequent plays."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
)

from earshot.functions.clock import MICROS_PER_HOUR
from earshot.operators.cleaning import (
    PAIR_COLUMNS,
    distinct_links,
    drop_nulls,
    select_members_by_kind,
    aggregate_by_member,
    filter_valid_rows,
)
from earshot.operators.skew import (
    lookup_join,
    with_grouped_windows,
    running_min,
    running_sum,
)

# Reasons a model cannot score a pair, in order of precedence, followed by the scorable class.
COVERAGE_CLASSES = ("invalid", "cold_user", "cold_item", "scorable")


def get_known_members(interactions: DataFrame) -> DataFrame:
    """Return the users and items that a model trained on ``interactions`` would cover, as ``kind, id``."""
    return aggregate_by_member(filter_valid_rows(interactions))


def with_coverage(pairs: DataFrame, known_members: DataFrame) -> DataFrame:
    """Add ``coverage``, the first of ``COVERAGE_CLASSES`` that applies given ``known_members``."""
    for kind in ("user", "item"):
        known_ids = select_members_by_kind(known_members, kind).select(
            f"{kind}_id", lit(True).alias(f"_known_{kind}")
        )
        pairs = lookup_join(pairs, known_ids, f"{kind}_id", "left")
    coverage = (
        when(expr("user_id IS NULL OR item_id IS NULL"), "invalid")
        .when(isnull("_known_user"), "cold_user")
        .when(isnull("_known_item"), "cold_item")
        .otherwise("scorable")
    )
    return pairs.withColumn("coverage", coverage).drop("_known_user", "_known_item")


def drop_cold(pairs: DataFrame, known_members: DataFrame) -> DataFrame:
    """Keep the pairs whose user and item are both in ``known_members``."""
    for kind in ("user", "item"):
        pairs = lookup_join(
            pairs, select_members_by_kind(known_members, kind), f"{kind}_id", "semi"
        )
    return pairs


def drop_seen(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop the pairs that occur in ``seen``. ``pairs`` is expected to be distinct."""
    return pairs.join(distinct_links(seen).hint("merge"), PAIR_COLUMNS, "anti")


def flag_links(pairs: DataFrame, links: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether the pair is in ``links``, which must be distinct."""
    return lookup_join(
        pairs,
        links.select(*PAIR_COLUMNS, lit(True).alias(flag_column)),
        PAIR_COLUMNS,
        "left",
    ).fillna(False, [flag_column])


def union_pairs_with_flags(**sources: DataFrame) -> DataFrame:
    """Return the distinct pairs across all sources, with one boolean membership column per source.

    This takes a single shuffle, whereas deduplicating each source and joining them takes several.
    """
    tagged_dfs, flags = [], []
    for source_index, (name, df) in enumerate(sources.items()):
        tagged_dfs.append(
            drop_nulls(df, *PAIR_COLUMNS).select(
                *PAIR_COLUMNS, lit(source_index).alias("source")
            )
        )
        flags.append(bool_or(col("source") == source_index).alias(name))
    return reduce(DataFrame.union, tagged_dfs).groupBy(*PAIR_COLUMNS).agg(*flags)


def attribute_plays_to_requests(
    requests: DataFrame, plays: DataFrame, hours: int = 24
) -> DataFrame:
    """Add ``n_plays`` and ``first_played_at`` to each request, from its pair's plays in the next ``hours``.

    Both inputs must be deduplicated and free of nulls. A pair can have very many requests and plays, so this
    avoids a range join: it keeps a running play count per pair in reverse time order, and takes the
    difference between the counts at the start and end of each request's attribution window.
    """
    request_columns = ["request_id", *PAIR_COLUMNS, "requested_at"]
    boundaries = requests.select(
        *request_columns, explode(lit([0, hours * MICROS_PER_HOUR])).alias("offset")
    )
    boundaries = boundaries.withColumns(
        {"at": unix_micros("requested_at") + col("offset"), "n": lit(0)}
    )
    play_counts = plays.groupBy(*PAIR_COLUMNS, "played_at").agg(count("*").alias("n"))
    timeline = boundaries.unionByName(
        play_counts.withColumn("at", unix_micros("played_at")), allowMissingColumns=True
    )
    # Plays have a null request id and sort first on timestamp ties, so they count as "at or after" a boundary.
    latest_first = [desc("at"), asc_nulls_first("request_id")]
    running_totals = with_grouped_windows(
        timeline,
        PAIR_COLUMNS,
        latest_first,
        {"n_later": running_sum("n"), "next": running_min("played_at")},
    )
    is_start = col("offset") == 0
    n_plays = F.sum(when(is_start, col("n_later")).otherwise(-col("n_later")))
    first_played_at = when(n_plays > 0, F.min("next"))
    return (
        drop_nulls(running_totals, "request_id")
        .groupBy(*request_columns)
        .agg(n_plays.alias("n_plays"), first_played_at.alias("first_played_at"))
    )
