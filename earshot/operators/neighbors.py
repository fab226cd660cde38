"""Item-item similarity from audience overlap, and recommendations based on it.

A user with n items produces O(n^2) item pairs, so this module avoids a self-join on users while still
returning exact results:

* Items are numbered by descending popularity, and each pair is counted once, in the less popular item's block.
  For each of that item's users, the block receives only the numbers of the user's more popular items, and it
  emits only pairs that may reach the top k.
* The few heaviest users, such as shared accounts, are excluded from the basket shuffle. Each item has a bitmask
  of these users, and ``_find_heavy_user_candidates`` adds the few pairs that can rank through them alone.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from earshot.functions.batches import positions_in_runs, find_runs
from earshot.operators.cleaning import PAIR_COLUMNS
from earshot.operators.skew import (
    hash_block_column,
    find_hot_keys,
    lookup_join,
    with_sliced_windows,
    apply_per_block,
    row_position,
    top_k,
)
from earshot.session import group_limit, task_count
from earshot.sources.scratch import materialize

MAX_LIGHT_ITEMS = 1_000
MAX_HEAVY_USERS = 10

# A block's work is the total basket size over its items' users, which also bounds the number of ids it receives.
MIN_WORK_PER_BLOCK = 100_000
MAX_WORK_PER_BLOCK = 4_000_000

MIN_LINKS_PER_TASK = 20_000
MAX_LINKS_PER_TASK = 250_000

# An item is hot if its work exceeds this multiple of the per-group row limit.
WORK_PER_GROUP_ROW = 20

# ``traits`` is a bit field. From high to low bits: audience size, hot item flag, heavy user bitmask.
HOT_ITEM_FLAG = 1 << MAX_HEAVY_USERS
HEAVY_USERS = HOT_ITEM_FLAG - 1
AUDIENCE_SHIFT = MAX_HEAVY_USERS + 1

OVERLAP_SCHEMA = (
    "own_number long, own_traits long, number long, traits long, n_light long"
)


def item_neighbors(
    links: DataFrame,
    k: int = 10,
    min_shared: int = 3,
    max_light_items: int = MAX_LIGHT_ITEMS,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours among items that share at least ``min_shared`` users with it.

    Columns: ``item_id, rank, neighbor_id, n_shared, similarity`` (cosine similarity of the two audiences). Ties
    are broken by the smaller id. Only users with more than ``max_light_items`` items can be treated as heavy,
    which affects performance but never the result.
    """
    spark = links.sparkSession
    links = materialize(links).select(*PAIR_COLUMNS)
    basket_sizes = materialize(links.groupBy("user_id").agg(count("*").alias("size")))
    heavy_users = (
        basket_sizes.filter(col("size") > max_light_items)
        .orderBy(desc("size"), "user_id")
        .head(MAX_HEAVY_USERS)
    )
    user_bits = (
        when(col("user_id") == row.user_id, 1 << i) for i, row in enumerate(heavy_users)
    )
    flagged_links = links.withColumn("bit", coalesce(*user_bits, lit(0)))
    hot_bit = when(
        col("work") > WORK_PER_GROUP_ROW * group_limit(spark), HOT_ITEM_FLAG
    ).otherwise(0)
    items = materialize(
        lookup_join(flagged_links, basket_sizes, "user_id", "left")
        .groupBy("item_id")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS audience",
                    "bit_or(bit) AS heavy",
                    "sum(if(bit = 0, size, 0)) AS work",
                ],
            )
        )
        .filter(col("audience") >= min_shared)
        .withColumn(
            "traits", shiftleft("audience", AUDIENCE_SHIFT) + hot_bit + col("heavy")
        )
    )
    numbered = with_sliced_windows(
        items, [], [desc("traits"), "item_id"], {"number": row_position()}
    )
    items = materialize(numbered.withColumn("number", col("number").cast("int")))
    overlaps = _compute_light_user_overlap(
        flagged_links.filter("bit = 0"), items, k, min_shared
    )
    if len(heavy_users) >= min_shared:
        overlaps = overlaps.unionByName(
            _find_heavy_user_candidates(items, k, min_shared)
        )
    n_shared = expr(
        f"sum(n_light) + bit_count(own_traits & traits & {HEAVY_USERS})"
    ).alias("n_shared")
    pairs = overlaps.groupBy("own_number", "own_traits", "number", "traits").agg(
        n_shared
    )
    item_audience, neighbor_audience = (
        shiftright(traits, AUDIENCE_SHIFT) for traits in ("own_traits", "traits")
    )
    # Sort by a single ratio of integers, with no square root, so equal similarities tie exactly.
    similarity_desc = (expr("double(n_shared) * n_shared") / neighbor_audience).desc()
    similarity = col("n_shared") / sqrt(
        item_audience.cast("double") * neighbor_audience
    )
    rank = F.rank().over(Window.partitionBy("own_number").orderBy(similarity_desc))
    candidates = (
        pairs.filter(col("n_shared") >= min_shared)
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )
    id_lookup = items.selectExpr("bigint(number)", "bigint(item_id)")
    candidates = lookup_join(
        candidates, id_lookup.toDF("number", "neighbor_id"), "number"
    )
    candidates = lookup_join(
        candidates, id_lookup.toDF("own_number", "item_id"), "own_number"
    )
    ranked = top_k(candidates, ["item_id"], [similarity_desc, "neighbor_id"], k)
    return ranked.select(
        "item_id", "rank", "neighbor_id", "n_shared", similarity.alias("similarity")
    )


def recommend_from_neighbors(
    links: DataFrame, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unplayed items, scored by summed similarity to the items they have played.

    Columns: ``user_id, rank, item_id, score, n_sources``. ``n_sources`` counts the user's items that have the
    recommended item as a neighbour.
    """
    entry = struct(col("neighbor_id").alias("item_id"), "similarity")
    neighbor_lists = materialize(
        neighbors.groupBy("item_id").agg(collect_list(entry).alias("entries"))
    )
    spark = links.sparkSession
    links = materialize(links).select(*PAIR_COLUMNS)
    n_tasks = task_count(
        spark, links.count(), at_least=MIN_LINKS_PER_TASK, at_most=MAX_LINKS_PER_TASK
    )
    hot_keys = find_hot_keys(links, ["user_id"])
    hot_users = broadcast(spark.createDataFrame(hot_keys))
    # Explode the lists only after repartitioning by user, so only hot users' candidates are shuffled.
    # A sort-merge join emits the copies of a list consecutively, so they compress well.
    regular_links = lookup_join(
        links.join(hot_users, "user_id", "anti"),
        neighbor_lists.hint("merge"),
        "item_id",
        "left",
    )
    recommendations = _rank_candidates(regular_links.repartition(n_tasks, "user_id"), k)
    if not hot_keys.num_rows:
        return recommendations
    return recommendations.union(
        _rank_candidates(
            lookup_join(
                links.join(hot_users, "user_id", "semi"),
                neighbor_lists,
                "item_id",
                "left",
            ),
            k,
        )
    )


def _rank_candidates(links_with_neighbors: DataFrame, k: int) -> DataFrame:
    """Explode each link's neighbour ``entries``, sum similarity per candidate and keep each user's top ``k``."""
    # Append the user's own item with a null similarity to mark it as already played.
    played_marker = array(
        struct("item_id", lit(None).cast("double").alias("similarity"))
    )
    candidates = (
        links_with_neighbors.select(
            "user_id", inline(coalesce(concat("entries", played_marker), played_marker))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("similarity").alias("score"),
            count("similarity").alias("n_sources"),
            bool_or(isnull("similarity")).alias("is_own"),
        )
        .filter("NOT is_own")
    )
    # Floating-point sums depend on summation order, so rank on scores rounded to nine decimal places.
    ranked = top_k(
        candidates, ["user_id"], [floor(col("score") * 1e9 + 0.5).desc(), "item_id"], k
    )
    return ranked.select("user_id", "rank", "item_id", "score", "n_sources")


def _compute_light_user_overlap(
    light_links: DataFrame, items: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Count shared light users for pairs that may reach the top ``k``. Hot items are salted across blocks by user."""
    spark, (total_work, n_links) = (
        light_links.sparkSession,
        items.agg(F.sum("work"), F.sum("audience")).first(),
    )
    n_blocks = task_count(
        spark, total_work or 0, at_least=MIN_WORK_PER_BLOCK, at_most=MAX_WORK_PER_BLOCK
    )
    n_tasks = task_count(
        spark, n_links or 0, at_least=MIN_LINKS_PER_TASK, at_most=MAX_WORK_PER_BLOCK
    )
    # Items with equal traits are numbered consecutively, so each run's first number is enough to look up traits.
    trait_runs = (
        items.groupBy("traits")
        .agg(F.min("number").alias("first"))
        .toArrow()
        .sort_by("first")
    )
    n_salts = greatest(
        ceil(col("work") / (WORK_PER_GROUP_ROW * group_limit(spark))), lit(1)
    )
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_col = hash_block_column(
        n_blocks, "number", pmod(xxhash64("user_id"), "n_parts")
    )
    baskets = (
        lookup_join(
            light_links,
            items.select("item_id", "number", n_salts.alias("n_parts")),
            "item_id",
        )
        .repartition(n_tasks, "user_id")
        .select(
            block_col,
            "number",
            collect_list("number").over(preceding_window).alias("others"),
        )
        .filter(size("others") > 0)
    )
    count_overlap = partial(
        _count_block_overlap,
        k,
        min_shared,
        trait_runs["first"].to_numpy(),
        trait_runs["traits"].to_numpy(),
    )
    return apply_per_block(baskets, n_blocks, count_overlap, OVERLAP_SCHEMA)


def _count_block_overlap(
    k: int, min_shared: int, firsts: np.ndarray, traits: np.ndarray, baskets: pa.Table
) -> pa.Table:
    """Return a block's top pairs for regular items and its partial counts for hot items, in both directions."""
    item_numbers = np.repeat(
        baskets["number"].to_numpy().astype(np.int64),
        pc.list_value_length(baskets["others"]),
    )
    pair_keys = np.sort(
        item_numbers << 32 | pc.list_flatten(baskets["others"]).to_numpy()
    )
    starts, n_light = find_runs(pair_keys)
    pairs = np.stack([pair_keys[starts] >> 32, pair_keys[starts] & 0xFFFF_FFFF])
    traits = traits[np.searchsorted(firsts, pairs, "right") - 1]
    is_partial = (traits[0] & HOT_ITEM_FLAG) != 0
    n_shared = n_light + np.bitwise_count(traits[0] & traits[1] & HEAVY_USERS)
    is_distinct_pair = pairs[0] != pairs[1]
    tables = []
    eligible = np.flatnonzero((n_shared >= min_shared) & ~is_partial & is_distinct_pair)
    for src, dst in ((0, 1), (1, 0)):
        top_idx = _select_top_k_candidates(
            pairs[src, eligible], n_shared[eligible], traits[dst, eligible], k
        )
        selected = np.append(
            eligible[top_idx], np.flatnonzero(is_partial & is_distinct_pair)
        )
        columns = {
            "own_number": pairs[src, selected],
            "number": pairs[dst, selected],
            "n_light": n_light[selected],
        }
        tables.append(
            pa.table(
                {
                    **columns,
                    "own_traits": traits[src, selected],
                    "traits": traits[dst, selected],
                }
            )
        )
    return pa.concat_tables(tables)


def _select_top_k_candidates(
    item_numbers: np.ndarray, n_shared: np.ndarray, traits: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of pairs that may be in their item's top ``k``. Pairs must be sorted by item number.

    Number order matches id order only among items with equal traits, so ties across traits are left unresolved.
    """
    sort_key = _similarity_sort_key(n_shared, traits)
    order = np.lexsort((-sort_key, item_numbers))
    pos_in_item = positions_in_runs(item_numbers[order])
    pos_in_tie = np.minimum(pos_in_item, positions_in_runs(sort_key[order]))
    return order[
        pos_in_item
        - pos_in_tie
        + np.minimum(pos_in_tie, positions_in_runs(traits[order]))
        < k
    ]


def _similarity_sort_key(n_shared: np.ndarray, traits: np.ndarray) -> np.ndarray:
    return n_shared.astype(np.float64) * n_shared / (traits >> AUDIENCE_SHIFT)


def _find_heavy_user_candidates(items: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each item's top neighbours counting only heavy users.

    This is a superset of the final neighbours that share no light user. Items with the same heavy user bitmask
    have the same overlap with any other item, so only the ``k + 1`` with the smallest audiences matter. This
    bounds the collected table regardless of the number of items.
    """
    eligible = items.filter(bit_count("heavy") >= min_shared)
    top_per_mask = (
        top_k(eligible, ["heavy"], ["audience", "item_id"], k + 1)
        .toArrow()
        .sort_by("item_id")
    )
    masks = top_per_mask["heavy"].to_numpy()
    traits = top_per_mask["traits"].to_numpy()
    selected = []
    for mask in np.unique(masks):
        n_shared = np.bitwise_count(masks & mask)
        order = np.argsort(-_similarity_sort_key(n_shared, traits), kind="stable")
        selected += [
            (mask, row) for row in order[n_shared[order] >= min_shared][: k + 1]
        ]
    source_masks, rows = np.array(selected, np.int64).reshape(-1, 2).T
    neighbors_by_mask = pa.table(
        {
            "heavy": source_masks,
            "number": top_per_mask["number"].take(rows),
            "traits": traits[rows],
        }
    )
    source_items = eligible.selectExpr(
        "heavy", "number AS own_number", "traits AS own_traits"
    )
    candidates = lookup_join(
        source_items, items.sparkSession.createDataFrame(neighbors_by_mask), "heavy"
    ).filter("own_number != number")
    return candidates.selectExpr(
        "own_number", "own_traits", "number", "traits", "0L AS n_light"
    )
