"""Explain recommendations by decomposing each score into contributions from the items the user played.

A user's vector is a fixed matrix times the confidence-weighted sum of their items' vectors, so a score has one
term per played item (Hu, Koren and Volinsky, ICDM 2008, section 5).
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from earshot.functions.vectors import dot
from earshot.models.factors import FactorModel, TrainingSettings
from earshot.models.least_squares import invert_systems, masked_inverses
from earshot.operators.cleaning import PAIR_COLUMNS, INTERACTION_COLUMNS
from earshot.operators.link_blocks import Columns, LinkBlocks, Reduction, Shape
from earshot.operators.nesting import nest_ranked
from earshot.operators.skew import find_hot_keys, lookup_join, top_k
from earshot.sources.scratch import release, settled

REASONS_SCHEMA = "n_items long, listed_ids array<long>, reasons array<array<struct<item_id: long, contribution: double>>>"


def explain_lists(
    model: FactorModel, pairs: DataFrame, recs: DataFrame, n_reasons: int = 3
) -> DataFrame:
    """Add ``n_items``, the top contributions as ``reasons`` and the sum of the rest to each ranked recommendation.

    The model's user vectors must be the least-squares solutions for ``pairs``, as they are after training on them.
    """
    recs, hot_keys = settled(recs), find_hot_keys(pairs, ["user_id"])
    hot_users = broadcast(pairs.sparkSession.createDataFrame(hot_keys))
    explained = _explain_in_blocks(
        model,
        *(df.join(hot_users, "user_id", "anti") for df in (pairs, recs)),
        n_reasons,
    )
    if hot_keys.num_rows:
        hot_pairs, hot_recs = (
            settled(df.join(hot_users, "user_id", "semi")) for df in (pairs, recs)
        )
        explained = explained.unionByName(
            _explain_with_joins(model, hot_pairs, hot_recs, n_reasons)
        )
    remainder = aggregate(
        "reasons", col("score"), lambda acc, reason: acc - reason["contribution"]
    )
    other_contributions = when(col("n_items") > n_reasons, remainder).otherwise(0.0)
    return explained.select(
        *recs.columns,
        "n_items",
        "reasons",
        other_contributions.alias("other_contributions"),
    )


def _explain_in_blocks(
    model: FactorModel, pairs: DataFrame, recs: DataFrame, n_reasons: int
) -> DataFrame:
    """Co-locate each user's history and recommendations in one block, and emit only the top contributions."""
    # Encode recommendations as pairs with a weight of 0.
    links = settled(
        pairs.select(*INTERACTION_COLUMNS).union(recs.select(*PAIR_COLUMNS, lit(0)))
    )
    # Append a 1 to distinguish trained vectors from the zero vectors used for missing items.
    vectors = model.items.selectExpr(
        "item_id", "array_append(features, float(1)) AS features"
    )
    reduction = Reduction(
        partial(_top_contributions, model.gram("item"), model.settings, n_reasons),
        REASONS_SCHEMA,
    )
    blocks = LinkBlocks(links, "user", replace(Shape.of(links), hot={}))
    per_user = settled(
        blocks.reduce(vectors, model.settings.factor_rank + 1, reduction).drop("routes")
    )
    blocks.release()
    release(links)
    return (
        recs.join(per_user.hint("merge"), "user_id")
        .withColumn(
            "reasons",
            expr("get(reasons, int(array_position(listed_ids, bigint(item_id))) - 1)"),
        )
        .filter(array_size("reasons") > 0)
        .drop("listed_ids")
    )


def _top_contributions(
    gram: np.ndarray,
    settings: TrainingSettings,
    n_reasons: int,
    marked: np.ndarray,
    weights: np.ndarray,
    items: np.ndarray,
) -> Columns:
    vectors = np.ascontiguousarray(marked[:, :, :-1])
    is_trained = marked[:, :, -1] > 0
    is_recommended = is_trained & (weights == 0)
    is_played = is_trained & (weights > 0)
    user_idx = np.arange(len(weights))[:, None]
    rec_idx = np.argsort(~is_recommended, kind="stable")[
        :, : is_recommended.sum(axis=1).max()
    ]
    projections = (
        vectors[user_idx, rec_idx]
        @ masked_inverses(gram, settings, vectors, weights).mT
    )
    # Unlike matmul, einsum gives identical vectors exactly equal contributions, so ties go to the smaller id.
    contributions = np.einsum("ulf,upf->ulp", projections, vectors) * (
        1 + settings.alpha * weights[:, None]
    )
    rec_users, rec_positions = np.nonzero(is_recommended[user_idx, rec_idx])
    contributions = np.where(
        is_played[rec_users], contributions[rec_users, rec_positions], -np.inf
    )
    top_idx = np.argsort(-contributions, kind="stable")[:, :n_reasons]
    is_reason = is_played[rec_users[:, None], top_idx]
    fields = (
        items[rec_users[:, None], top_idx][is_reason],
        np.take_along_axis(contributions, top_idx, 1)[is_reason],
    )
    reasons = _to_ragged_lists(
        pa.StructArray.from_arrays(fields, ["item_id", "contribution"]), is_reason
    )
    return {
        "n_items": (weights > 0).sum(axis=1),
        "listed_ids": _to_ragged_lists(items[is_recommended], is_recommended),
        "reasons": _to_ragged_lists(reasons, is_recommended),
    }


def _to_ragged_lists(values: np.ndarray | pa.Array, mask: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per row of ``mask``, with one value for each true entry."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32), values
    )


def _explain_with_joins(
    model: FactorModel, pairs: DataFrame, recs: DataFrame, n_reasons: int
) -> DataFrame:
    """Compute contributions with joins, one row each, for users whose history is too large for a single task."""
    dim = model.settings.factor_rank
    vectors = model.items.select("item_id", "features")
    inverses = invert_systems(LinkBlocks(pairs, "user"), vectors, model.settings)
    row_dot_sql = " + ".join(
        f"inverse[{dim} * i + {j}] * features[{j}]" for j in range(dim)
    )
    projection = expr(f"transform(sequence(0, {dim - 1}), i -> {row_dot_sql})").alias(
        "probe"
    )
    projections = (
        lookup_join(recs, vectors, "item_id")
        .join(inverses.hint("merge"), "user_id")
        .groupBy("user_id")
        .agg(
            collect_list(struct(col("rank").alias("place"), projection)).alias("probes")
        )
    )
    contribution = (1 + lit(float(model.settings.alpha)) * col("weight")) * dot(
        "probe", "features", dim
    )
    contributions = (
        lookup_join(
            lookup_join(pairs, vectors, "item_id"), projections.hint("merge"), "user_id"
        )
        .select("user_id", "item_id", "weight", "features", inline("probes"))
        .select("user_id", "place", "item_id", contribution.alias("contribution"))
    )
    top_contributions = top_k(
        contributions,
        ["user_id", "place"],
        [desc("contribution"), "item_id"],
        n_reasons,
    )
    reasons = nest_ranked(
        top_contributions,
        ["user_id", "place"],
        "rank",
        ["item_id", "contribution"],
        "reasons",
    )
    explained = recs.join(
        reasons.withColumnRenamed("place", "rank").hint("merge"), ["user_id", "rank"]
    )
    return explained.join(
        model.users.selectExpr("user_id", "n_pairs AS n_items"), "user_id", "left"
    )
