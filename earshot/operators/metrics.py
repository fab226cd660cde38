"""Recommendation quality metrics.

``scored`` is a DataFrame of ``user_id, score, is_positive``. A user's AUC is defined over all of their
(positive, negative) pairs, which are counted without ever being materialized.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    nullif,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from earshot.functions.randomness import DEFAULT_SEED, sample_poisson, seeded_hash
from earshot.operators.cleaning import PAIR_COLUMNS
from earshot.operators.nesting import aggregate_to_rows
from earshot.operators.skew import (
    group_sum,
    lookup_join,
    with_grouped_windows,
    with_sliced_windows,
    running_sum,
)
from earshot.sources.scratch import materialize

# Maps each averaging mode to SQL expressions for its user filter and its per-user value.
AUC_MODES = {
    "strict": ("num_pairs > 0", "num_wins / num_pairs"),
    "half_ties": ("num_pairs > 0", "(num_wins + num_ties / 2) / num_pairs"),
    "legacy": ("num_wins > 0", "num_wins div num_pairs"),
}

DRAWS_PER_BATCH = 1_000_000


def count_labels_by_score(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``n_positives`` and ``n_negatives`` at each distinct score."""
    return scored.groupBy(*keys, "score").agg(
        count_if("is_positive").alias("n_positives"),
        count_if(~col("is_positive")).alias("n_negatives"),
    )


def compute_auc_counts(
    scored: DataFrame,
    keys: Sequence[str] = ("user_id",),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute label counts, ``num_pairs``, ``num_wins``, ``num_ties`` and ``auc`` for each user with a pair.

    A pair is a win if its positive scores strictly higher, and ``auc`` is the fraction of pairs that are wins.
    ``sized_by`` is forwarded to ``with_grouped_windows``.
    """
    cumulative = with_grouped_windows(
        count_labels_by_score(scored, keys),
        keys,
        ["score"],
        {"n_up_to": running_sum("n_negatives")},
        sized_by,
    )
    return _with_auc(
        cumulative.groupBy(*keys).agg(
            F.sum("n_positives").alias("n_positives"),
            F.sum("n_negatives").alias("n_negatives"),
            expr("sum(n_positives * (n_up_to - n_negatives))").alias("num_wins"),
            expr("sum(n_positives * n_negatives)").alias("num_ties"),
        )
    )


def compute_catalog_auc_counts(
    user_items: DataFrame, item_scores: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Like ``compute_auc_counts`` for non-personalized scores, with all other catalog items as a user's negatives.

    ``user_items`` holds distinct ``user_id, item_id, is_positive``; ``item_scores`` holds ``item_id, score``,
    with missing items scoring 0; ``catalog`` holds distinct item ids. Each positive is compared with the whole
    catalog through a single score histogram, then its comparisons with the user's own items are subtracted.
    """
    items = item_scores.join(
        catalog.withColumn("is_listed", lit(True)), "item_id", "full"
    )
    items = materialize(
        items.select("item_id", coalesce("score", lit(0)).alias("score"), "is_listed")
    )
    score_counts = (
        lookup_join(user_items, items, "item_id", "left")
        .groupBy("user_id", coalesce("score", lit(0)).alias("score"))
        .agg(
            count_if("is_positive").alias("n_positives"),
            count("is_listed").alias("n_own"),
        )
    )
    window_aggs = {"own_up_to": running_sum("n_own"), "all_own": group_sum("n_own")}
    cumulative = with_grouped_windows(score_counts, ["user_id"], ["score"], window_aggs)
    return _with_auc(
        lookup_join(
            cumulative.filter("n_positives > 0"),
            _count_catalog_by_score(items),
            "score",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_positives").alias("n_positives"),
            expr("max(n_listed - all_own)").alias("n_negatives"),
            expr("sum(n_positives * ((n_up_to - n_at) - (own_up_to - n_own)))").alias(
                "num_wins"
            ),
            expr("sum(n_positives * (n_at - n_own))").alias("num_ties"),
        )
    )


def mean_auc(per_user: DataFrame, modes: Sequence[str] = tuple(AUC_MODES)) -> DataFrame:
    """Average the output of ``compute_auc_counts`` with equal weight per user. Always returns one row per mode.

    ``strict`` counts a tie as a loss and ``half_ties`` as half a win. ``legacy`` scores each user 0 or 1 and
    excludes users without a win; it is not a true AUC and exists only for comparison with results computed that way.
    """
    summaries = []
    for mode in modes:
        is_included, value = (expr(sql) for sql in AUC_MODES[mode])
        totals = [
            coalesce(F.sum(when(is_included, col(n))), lit(0)).alias(n)
            for n in ("num_pairs", "num_wins")
        ]
        summaries.append(
            struct(
                lit(mode).alias("auc_mode"),
                count_if(is_included).alias("n_users"),
                *totals,
                _deterministic_mean(when(is_included, value)).alias("mean_auc"),
            )
        )
    return aggregate_to_rows(per_user, summaries)


def rmse(condition: Column | None = None) -> Column:
    """Return an aggregate for the RMSE of ``score`` against ``label``, over rows matching ``condition`` if given."""
    squared_error = F.pow(col("score") - col("label"), 2)
    return sqrt(
        avg(squared_error if condition is None else when(condition, squared_error))
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Compute the ROC curve over all users: ``tpr`` and ``fpr`` with each distinct score as the ``threshold``."""
    window_aggs = {
        "true_positives": running_sum("n_positives"),
        "false_positives": running_sum("n_negatives"),
        "positives": group_sum("n_positives"),
        "negatives": group_sum("n_negatives"),
    }
    return with_sliced_windows(
        count_labels_by_score(scored), [], [desc("score")], window_aggs
    ).selectExpr(
        "score AS threshold",
        "n_positives",
        "n_negatives",
        "try_divide(true_positives, positives) AS tpr",
        "try_divide(false_positives, negatives) AS fpr",
    )


def compute_ranking_metrics(
    recommendations: DataFrame, positives: DataFrame, max_k: int = 10
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at every ``k`` up to ``max_k``.

    ``recommendations`` holds ``user_id, rank, item_id``. Metrics are averaged over the users in ``positives``,
    whose rows must be distinct.
    """
    cutoffs = range(1, max_k + 1)
    ideal_dcg = lit(list(accumulate(1 / math.log2(rank + 1) for rank in cutoffs)))
    per_user = (
        positives.join(
            recommendations.filter(col("rank") <= max_k), PAIR_COLUMNS, "left"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_positives"),
            *(expr(f"count_if(rank <= {k}) AS hits_{k}") for k in cutoffs),
            *(
                expr(f"sum(if(rank <= {k}, 1 / log2(rank + 1), 0)) AS gain_{k}")
                for k in cutoffs
            ),
        )
        .withColumn("ideal", ideal_dcg)
    )
    summaries = [expr(f"""struct(
            {k} AS k,
            count(*) AS n_users,
            avg(hits_{k} / {k}) AS mean_precision,
            avg(hits_{k} / n_positives) AS mean_recall,
            avg(if(hits_{k} > 0, 1, 0)) AS hit_rate,
            avg(gain_{k} / element_at(ideal, int(least({k}, n_positives)))) AS mean_ndcg
        )""") for k in cutoffs]
    return aggregate_to_rows(per_user, summaries)


def bootstrap_interval(
    per_user: DataFrame,
    n_resamples: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with ``n_users``, the exact ``mean_auc`` and its percentile interval ``ci_low`` to ``ci_high``.

    Uses a Poisson bootstrap: each user appears Poisson(1) times in a resample, so tasks need no coordination,
    and ``n`` users with the same AUC can be sampled with a single Poisson(``n``) draw.
    """
    auc_histogram = materialize(per_user.groupBy("auc").count())
    seeded = auc_histogram.select("auc", "count", seeded_hash("bootstrap", seed, "auc"))
    resample_means = (
        seeded.mapInArrow(
            partial(_compute_resample_totals, n_resamples),
            "resample long, total double, size double",
        )
        .groupBy("resample")
        .agg(try_divide(F.sum("total"), F.sum("size")).alias("mean"))
    )
    bounds = resample_means.agg(
        percentile("mean", [(1 - confidence_level) / 2, (1 + confidence_level) / 2])
    ).scalar()
    estimate = auc_histogram.selectExpr(
        "coalesce(sum(count), 0) AS n_users",
        "sum(auc * count) / sum(count) AS mean_auc",
    )
    return estimate.withColumn("bounds", bounds).selectExpr(
        *estimate.columns, "bounds[0] AS ci_low", "bounds[1] AS ci_high"
    )


def _compute_resample_totals(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(n_resamples)
    size = np.zeros(n_resamples)
    for batch in batches:
        aucs, counts, seeds = (column.to_numpy() for column in batch.columns)
        for n_users in np.unique(counts).tolist():
            matching_rows = np.flatnonzero(counts == n_users)
            for rows in np.array_split(
                matching_rows, 1 + len(matching_rows) * n_resamples // DRAWS_PER_BATCH
            ):
                weights = sample_poisson(seeds[rows], n_users, n_resamples)
                total += aucs[rows] @ weights
                size += weights.sum(axis=0)
    yield pa.record_batch(
        {"resample": np.arange(n_resamples), "total": total, "size": size}
    )


def _count_catalog_by_score(items: DataFrame) -> DataFrame:
    """Return the count, cumulative count and total of catalog items per score, including 0 for unknown items."""
    default_score = items.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("score")
    )
    scores = items.unionByName(default_score, allowMissingColumns=True)
    histogram = scores.groupBy("score").agg(count("is_listed").alias("n_at"))
    return with_sliced_windows(
        histogram,
        [],
        ["score"],
        {"n_up_to": running_sum("n_at"), "n_listed": group_sum("n_at")},
    )


def _with_auc(counts: DataFrame) -> DataFrame:
    *leading_cols, wins_col, ties_col = counts.columns
    with_pairs = counts.selectExpr(
        *leading_cols, "n_positives * n_negatives AS num_pairs", wins_col, ties_col
    )
    return with_pairs.filter("num_pairs > 0").withColumn(
        "auc", try_divide("num_wins", "num_pairs")
    )


def _deterministic_mean(fraction: Column) -> Column:
    """Average using an order-independent decimal sum, so models with identical rankings tie exactly."""
    return F.sum(fraction.cast("decimal(20, 18)")).cast("double") / nullif(
        count(fraction), lit(0)
    )
