"""Jaccard similarity self-join on users' item sets, using prefix filtering followed by exact verification.

With every set sorted by ascending item frequency, two similar sets must share an item in their prefixes
(Xiao et al., WWW 2008). Only the prefixes are joined, so popular items rarely generate candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, pmod

from earshot.functions.randomness import set_digest
from earshot.operators.cleaning import PAIR_COLUMNS
from earshot.operators.skew import (
    lookup_join,
    with_grouped_windows,
    row_position,
    tiled_join,
)
from earshot.sources.scratch import materialize

# Number of 64-bit words in the bitmap that each item set is hashed into.
BITMAP_WORDS = 4


def similar_users(
    links: DataFrame, threshold: float = 0.5, min_items: int = 10
) -> DataFrame:
    """Return ``user_a, user_b, n_shared, jaccard`` for user pairs with Jaccard similarity of at least ``threshold``.

    Only users with at least ``min_items`` items are considered. Results are exact and complete. Users with
    identical sets are deduplicated before the search and expanded afterwards, so duplicate accounts add no
    search cost.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    links = materialize(links).select(*PAIR_COLUMNS)
    signatures = materialize(
        _compute_set_signatures(links).filter(col("size") >= min_items)
    )
    leaders = signatures.groupBy("high", "low").agg(F.min("user_id").alias("leader"))
    users = materialize(lookup_join(signatures, leaders, ["high", "low"], "left"))
    deduplicated_users = users.filter("user_id = leader")

    prefixes = materialize(_select_prefix_links(links, deduplicated_users, threshold))
    matches = _verify_candidate_pairs(
        _generate_candidate_pairs(prefixes, threshold), links, threshold
    )

    self_pairs = (
        users.filter("user_id != leader")
        .selectExpr("leader AS a", "leader AS b", "size", "1.0d")
        .distinct()
    )
    pairs = matches.union(self_pairs)
    for side in "ab":
        pairs = tiled_join(
            materialize(pairs),
            users.selectExpr(f"leader AS {side}", f"user_id AS member_{side}"),
            [side],
        )
    return pairs.filter("a != b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS user_a",
        "greatest(member_a, member_b) AS user_b",
        "n_shared",
        "jaccard",
    )


def _compute_set_signatures(links: DataFrame) -> DataFrame:
    """Return the ``size``, digest (``high, low``) and ``bitmap`` of each user's item set."""
    bits = links.withColumn("bit", pmod(F.hash("item_id"), lit(64 * BITMAP_WORDS)))
    words = [
        expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))")
        for word in range(BITMAP_WORDS)
    ]
    signatures = bits.groupBy("user_id").agg(
        count("*").alias("size"),
        set_digest("item_id").alias("digest"),
        array(*words).alias("bitmap"),
    )
    return signatures.select("user_id", "size", "digest.*", "bitmap")


def _select_prefix_links(
    links: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return the links in each user's prefix; ``n_left`` counts the items from that position to the end of the set."""
    item_counts = links.groupBy("item_id").agg(count("*").alias("audience"))
    with_counts = lookup_join(links, item_counts, "item_id", "left")
    ranked = with_grouped_windows(
        with_counts,
        ["user_id"],
        ["audience", "item_id"],
        {"place": row_position()},
        sized_by=links,
    )
    return (
        lookup_join(ranked, signatures.select("user_id", "size", "bitmap"), "user_id")
        .selectExpr(*PAIR_COLUMNS, "size", "size - place + 1 AS n_left", "bitmap")
        .filter(col("n_left") / col("size") >= threshold)
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``a, b, size_a, size_b`` that may reach the threshold, where ``a`` has the smaller set.

    Two upper bounds on the overlap prune pairs before the join output is shuffled. Positional filter: the
    overlap cannot exceed either set's suffix starting at their rarest common item. Bitmap filter: every
    differing bit implies an item that is in only one of the sets.
    """
    filter_columns = ("size", "n_left", "bitmap")
    smaller, larger = (
        prefixes.selectExpr(
            "item_id",
            f"user_id AS {side}",
            *(f"{name} AS {name}_{side}" for name in filter_columns),
        )
        for side in "ab"
    )
    smaller = smaller.filter(expr("n_left_a / (2 * size_a - n_left_a)") >= threshold)
    hamming_sql = " + ".join(
        f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])"
        for word in range(BITMAP_WORDS)
    )
    max_overlap = expr(
        f"least(n_left_a, n_left_b, (size_a + size_b - ({hamming_sql})) div 2)"
    )
    return (
        tiled_join(smaller, larger, ["item_id"])
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(max_overlap / (expr("size_a + size_b") - max_overlap) >= threshold)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Return ``a, b, n_shared, jaccard`` for matching pairs, using joins so that no set has to fit in one row."""
    items_of_a = lookup_join(
        links.withColumnRenamed("user_id", "a"), materialize(candidates), "a"
    )
    return (
        lookup_join(
            items_of_a,
            links.withColumnRenamed("user_id", "b").hint("merge"),
            ["b", "item_id"],
            "semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("n_shared"))
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS jaccard"
        )
        .filter(col("jaccard") >= threshold)
    )
