"""Tests for metrics on hand-computed cases, evaluation against a reference loop, and grid search."""

from collections import defaultdict
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from earshot.models.popularity import PopularityModel
from earshot.models.training import fit
from earshot.operators.cleaning import normalize_weights
from earshot.operators.metrics import mean_auc, compute_auc_counts, rmse
from tests.support import connect_duckdb, collect_sorted_rows, scalar

# user_id -> (scores of positive items, scores of negative items)
SCORES = {
    1: ([0.9, 0.8], [0.1, 0.2]),
    2: ([0.9, 0.3], [0.5, 0.1]),
    3: ([0.0005], [0.02]),
    4: ([0.5], [0.5]),
    5: ([0.4], []),
}


def test_auc_modes_match_hand_computed_values(spark):
    rows = [
        (user, score, i == 0)
        for user, score_lists in SCORES.items()
        for i in (0, 1)
        for score in score_lists[i]
    ]
    auc_counts = compute_auc_counts(
        spark.createDataFrame(rows, "user_id long, score double, is_positive boolean")
    )
    assert collect_sorted_rows(
        auc_counts.select("user_id", "num_pairs", "num_wins", "num_ties")
    ) == [(1, 4, 4, 0), (2, 4, 3, 0), (3, 1, 0, 0), (4, 1, 0, 1)]
    assert collect_sorted_rows(mean_auc(auc_counts)) == [
        ("half_ties", 4, 10, 7, 0.5625),
        ("legacy", 2, 8, 7, 0.5),
        ("strict", 4, 10, 7, 0.4375),
    ]


def test_popularity_rmse_matches_hand_computed_value(spark):
    interactions = [
        (1, 10, 5),
        (1, 10, 7),
        (1, 11, 1),
        (2, 10, 2),
        (2, 99, 4),
        (3, 12, 6),
    ]
    interactions = spark.createDataFrame(
        interactions, "user_id long, item_id long, weight long"
    )
    baseline = PopularityModel.fit(interactions)
    assert collect_sorted_rows(baseline.items) == [
        (10, 14, 0.56),
        (11, 1, 0.04),
        (12, 6, 0.24),
        (99, 4, 0.16),
    ]
    assert baseline.transform(normalize_weights(interactions)).agg(rmse()).first()[
        0
    ] == pytest.approx(0.377128, abs=1e-6)
    assert (
        normalize_weights(interactions, max_weight=10).agg(F.max("label")).first()[0]
        == 0.7
    )


def test_zero_weights_give_null_scores_and_labels(spark):
    interactions = spark.createDataFrame(
        [(1, 1, 0)], "user_id long, item_id long, weight long"
    )
    assert PopularityModel.fit(interactions).items.first().score is None
    assert normalize_weights(interactions).first().label is None


def simulated_baseline_auc(data_dir, n_splits=10):
    """Estimate the popularity baseline's mean AUC over random splits, using all candidate negatives per user."""
    connection = connect_duckdb(data_dir)
    rng = np.random.default_rng(0)
    aucs = []
    histories = connection.sql(
        "SELECT list([artist_id, scrobbles]) FROM clean_rows GROUP BY user_id"
    ).fetchall()
    catalog_ids = np.unique(
        connection.sql(
            "SELECT artist_id FROM artist_catalog WHERE artist_id IS NOT NULL"
        ).fetchall()
    )
    for _ in range(n_splits):
        totals, test_sets = defaultdict(int), []
        for (history,) in histories:
            rows = rng.permutation(history)
            n_holdout = -(-len(history) // 10) * (len(history) > 4)
            for artist, count in rows[n_holdout:].tolist():
                totals[artist] += count
            if len(rows) > 20:
                test_sets.append(
                    (rows[: -(-n_holdout // 2), 0], ~np.isin(catalog_ids, rows[:, 0]))
                )
        scores = np.array([totals[artist] for artist in catalog_ids])
        aucs += [
            fmean((totals[artist] > scores[is_negative]).mean() for artist in positives)
            for positives, is_negative in test_sets
        ]
    return fmean(aucs)


def test_popularity_handles_weight_sums_that_overflow_int64(spark):
    rows = [(1, 7, 2**63 - 1), (2, 7, 5), (3, 8, 2**63 - 1), (4, 8, 6)]
    baseline = PopularityModel.fit(
        spark.createDataFrame(rows, "user_id long, item_id long, weight long")
    )
    assert collect_sorted_rows(baseline.chart()) == [(1, 8, 0.5), (2, 7, 0.5)]
