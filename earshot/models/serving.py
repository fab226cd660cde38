"""Top-k recommendations from a factor model. Ranks start at 1, and ties are broken by the smaller id."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, try_divide

from earshot.functions.vectors import l2_normalize
from earshot.models.factors import FactorModel
from earshot.models.popularity import PopularityModel, cross_join_chart
from earshot.operators.candidates import drop_seen
from earshot.operators.cleaning import distinct_ids
from earshot.operators.link_blocks import OPPOSITE_SIDE
from earshot.operators.skew import lookup_join, top_k
from earshot.operators.vector_search import VectorIndex, prune_candidate_vectors
from earshot.sources.scratch import materialize, settled

log = logging.getLogger(__name__)

USER_LIST_RENAMES = {"id": "user_id", "match_id": "item_id"}

# Initial number of extra candidates fetched to make up for seen items, and its multiplier on each retry.
SEEN_ALLOWANCE, ALLOWANCE_GROWTH = 200, 16

# Broadcast up to this many ids, so that filtering by them does not shuffle the full table.
MAX_BROADCAST_IDS = 500_000


def recommend_items(
    model: FactorModel, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return each trained user's top-k items, including played ones, as ``user_id, rank, item_id, score``.

    If ``users`` is given, restrict the result to the distinct trained users in its ``user_id`` column.
    """
    return _recommend_top_k(model, "user", k, users)


def recommend_users(
    model: FactorModel, k: int = 10, items: DataFrame | None = None
) -> DataFrame:
    """Return each trained item's top-k users, including existing listeners, as ``item_id, rank, user_id, score``.

    If ``items`` is given, restrict the result to the distinct trained items in its ``item_id`` column.
    """
    return _recommend_top_k(model, "item", k, items)


def recommend_unseen_items(
    model: FactorModel, links: DataFrame, k: int = 10
) -> DataFrame:
    """Like ``recommend_items``, but exclude the pairs in ``links``, which must be distinct."""
    return recommend_unseen_items_with_counts(model, links, k).drop("n_seen")


def recommend_unseen_items_with_counts(
    model: FactorModel, links: DataFrame, k: int = 10
) -> DataFrame:
    """Like ``recommend_unseen_items``, but add ``n_seen``, the user's link count.

    A user with n links has at least k unseen items in their top n + k, so most users are searched to that depth.
    Users with long histories start at a smaller depth, which grows only while they have fewer than k results.
    Their cost therefore depends on how many of their top items they have seen, not on their total history size.
    """
    seen_counts = links.groupBy(col("user_id").alias("id")).agg(
        count("*").alias("n_seen")
    )
    users = settled(
        _select_vectors(model, "user")
        .join(seen_counts, "id", "left")
        .fillna(0, "n_seen")
    )
    index = VectorIndex(_select_vectors(model, "item"), model.settings.factor_rank)
    rank_order = [desc("score"), "item_id"]
    allowance = SEEN_ALLOWANCE
    light_users = users.filter(col("n_seen") <= allowance)
    pending_users = materialize(users.filter(col("n_seen") > allowance))
    seen_links = _filter_links_by_users(links, pending_users, "anti").selectExpr(
        "user_id AS id", "item_id AS match_id"
    )
    light_user_recs = index.top_k_without(light_users, k, seen_links, col("n_seen") + k)
    results = [
        light_user_recs.withColumnsRenamed(
            {**USER_LIST_RENAMES, "n_excluded": "n_seen"}
        )
    ]
    while not pending_users.isEmpty():
        candidates = index.top_k(pending_users, allowance + k).withColumnsRenamed(
            USER_LIST_RENAMES
        )
        top_unseen = top_k(
            drop_seen(candidates, _filter_links_by_users(links, pending_users, "semi")),
            ["user_id"],
            rank_order,
            k,
        )
        pending_counts = pending_users.selectExpr("id AS user_id", "n_seen")
        attempt_recs = materialize(
            top_unseen.join(pending_counts, "user_id").select(*results[0].columns)
        )
        completed_ids = attempt_recs.filter(col("rank") == k).selectExpr(
            "user_id AS id"
        )
        pending_users = materialize(
            pending_users.filter(col("n_seen") > allowance).join(
                completed_ids, "id", "anti"
            )
        )
        results.append(
            attempt_recs.join(
                pending_users.selectExpr("id AS user_id"), "user_id", "anti"
            )
        )
        allowance *= ALLOWANCE_GROWTH
    return reduce(lambda acc, df: acc.union(df), results)


def recommend_items_approx(
    model: FactorModel, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Approximate ``recommend_items``, with the probe count tuned to reach ``recall`` on a sample of users."""
    users = _select_vectors(model, "user")
    index = build_item_index(model, k)
    n_probes = index.probes_for(users, k, recall, model.settings.seed)
    log.info("Searching with %d probes for a recall of %.2f", n_probes, recall)
    return index.top_k(users, k, n_probes).withColumnsRenamed(USER_LIST_RENAMES)


def items_with_fallback(
    model: FactorModel, baseline: PopularityModel, users: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend items to all ``users``, falling back to popularity for cold-start users, as recorded in ``source``."""
    users = materialize(distinct_ids(users, "user_id"))
    model_recs = recommend_items(model, k, users).withColumn("source", lit("model"))
    fallback_recs = cross_join_chart(
        users.join(model.users, "user_id", "anti"), baseline.chart(k)
    )
    recs = model_recs.unionByName(fallback_recs.withColumn("source", lit("popularity")))
    return recs.select("user_id", "rank", "source", "item_id", "score")


def similar_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each item's k nearest neighbours by cosine similarity, as ``item_id, rank, similar_id, similarity``."""
    unit_vectors = l2_normalize(_select_vectors(model, "item"), "features")
    candidates = VectorIndex(unit_vectors, model.settings.factor_rank, k + 1).top_k(
        unit_vectors, k + 1
    )
    neighbours = top_k(
        candidates.filter("id != match_id"), ["id"], [desc("score"), "match_id"], k
    )
    return neighbours.selectExpr(
        "id AS item_id",
        "rank",
        "match_id AS similar_id",
        "greatest(-1.0d, least(1.0d, score)) AS similarity",
    )


def compute_item_exposure(lists: DataFrame, baseline: PopularityModel) -> DataFrame:
    """Return each baseline item's share of the total weight, and its count and share of recommendations."""
    item_counts = materialize(lists.groupBy("item_id").agg(count("*").alias("n_lists")))
    return (
        baseline.items.withColumnRenamed("score", "listening_share")
        .join(item_counts, "item_id", "left")
        .fillna(0, ["n_lists"])
        .withColumn(
            "list_share",
            try_divide("n_lists", item_counts.agg(F.sum("n_lists")).scalar()),
        )
    )


def build_item_index(model: FactorModel, k: int) -> VectorIndex:
    """Index the model's item vectors for queries of up to ``k`` results per user vector."""
    return VectorIndex(_select_vectors(model, "item"), model.settings.factor_rank, k)


def _recommend_top_k(
    model: FactorModel, kind: str, k: int, query_ids: DataFrame | None
) -> DataFrame:
    queries = _select_vectors(model, kind)
    candidates = _select_vectors(model, OPPOSITE_SIDE[kind])
    if query_ids is not None:
        queries = settled(
            queries.join(
                _broadcast_if_small(
                    settled(distinct_ids(query_ids, f"{kind}_id").toDF("id"))
                ),
                "id",
                "semi",
            )
        )
        candidates = prune_candidate_vectors(candidates, queries, k)
    recs = VectorIndex(candidates, model.settings.factor_rank, k).top_k(queries, k)
    return recs.withColumnsRenamed(
        {"id": f"{kind}_id", "match_id": f"{OPPOSITE_SIDE[kind]}_id"}
    )


def _filter_links_by_users(links: DataFrame, users: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        links, _broadcast_if_small(users.selectExpr("id AS user_id")), "user_id", how
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _select_vectors(model: FactorModel, kind: str) -> DataFrame:
    return model.vectors.filter(col("kind") == kind).select("id", "features")
