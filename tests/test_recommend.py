"""Test the factor model serving jobs against brute-force scoring of all pairs with the same factors."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from earshot.models import serving
from earshot.models.factors import FactorModel
from earshot.models.training import fit
from earshot.operators.cleaning import clean_rows
from earshot.plans import recommend, structure
from earshot.sources.purchases import purchase_pairs
from earshot.sources.store import VersionedStore
from earshot.sources.tables import Tables
from tests.dense import assert_top_k_lists, weight_matrix
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_factor_matrix,
    collect_sorted_rows,
)


def build_dense_reference(interactions):
    model = fit(interactions)
    (users, user_vectors), (items, item_vectors) = collect_factor_matrix(
        model.users
    ), collect_factor_matrix(model.items)
    scores = user_vectors @ item_vectors.T
    return SimpleNamespace(
        users=users,
        items=items,
        user_vectors=user_vectors,
        item_vectors=item_vectors,
        scores=scores,
        weights=weight_matrix(interactions.collect(), users, items),
        score_of={
            (user, item): score
            for user, row in zip(users, scores)
            for item, score in zip(items, row)
        },
    )


def collect_user_lists(df):
    return df.select("user_id", "rank", "artist_id", "score").collect()


def collect_artist_lists(df):
    return df.select("artist_id", "rank", "user_id", "score").collect()


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).distinct().collect())


@pytest.fixture(scope="module")
def dense(spark, odd_dir):
    return build_dense_reference(clean_rows(Tables(spark, odd_dir).counts()))


@pytest.fixture(scope="module")
def names(odd_dir):
    return dict(
        connect_duckdb(odd_dir)
        .sql("SELECT artist_id, min(artist_name) FROM artist_catalog GROUP BY ALL")
        .fetchall()
    )


def test_returns_top_k_artists_per_user(spark, odd_dir, dense):
    assert_top_k_lists(
        collect_user_lists(recommend.recommend_for_users(spark, odd_dir)),
        dense.users,
        dense.items,
        dense.scores,
    )


def test_named_recommendations_round_half_to_even_and_allow_empty_lists(spark):
    recs = spark.createDataFrame(
        [(1, 2, 5, 0.0625), (1, 1, 6, 0.1875), (2, 1, 7, 1.0)],
        "user_id long, rank int, item_id long, score double",
    )
    catalog = spark.createDataFrame(
        [(5, "b"), (5, "a"), (6, None)], "item_id long, item_name string"
    )
    recs_by_user = dict(
        recommend.build_named_recommendations(
            recs, catalog, recs.select("user_id").distinct()
        ).collect()
    )
    assert recs_by_user == {1: [(6, None, 0.188), (5, "a", 0.062)], 2: []}


def test_returns_top_k_users_per_catalog_artist(spark, odd_dir, dense, names):
    result = recommend.recommend_for_artists(spark, odd_dir)
    in_catalog = [item in names for item in dense.items]
    assert_top_k_lists(
        collect_artist_lists(result),
        dense.items[in_catalog],
        dense.users,
        dense.scores.T[in_catalog],
    )
    assert collect_as_dict(result, "artist_id", "artist_name").items() <= names.items()


@pytest.mark.parametrize("chosen", [None, [700, 17, 17, 123_456, None, -7]])
def test_artist_subset_matches_full_recommendations(spark, odd_dir, dense, chosen):
    result = recommend.recommend_for_artist_subset(spark, odd_dir, chosen)
    selected = collect_as_dict(result, "pick_no", "artist_id")
    assert sorted(selected.items()) == list(
        enumerate([-7, 17, 700] if chosen else sorted(selected.values()), start=1)
    )
    assert len(selected) == 3
    is_selected = np.isin(dense.items, list(selected.values()))
    assert_top_k_lists(
        collect_artist_lists(result),
        dense.items[is_selected],
        dense.users,
        dense.scores.T[is_selected],
    )


@pytest.mark.parametrize("allowance", [2, 1_000])
def test_unseen_recommendations_return_up_to_k_candidates(
    spark, odd_dir, dense, monkeypatch, allowance
):
    monkeypatch.setattr("earshot.models.serving.SEEN_ALLOWANCE", allowance)
    result = recommend.recommend_unseen(spark, odd_dir)
    is_unseen = dense.weights == 0
    assert_top_k_lists(
        collect_user_lists(result),
        dense.users,
        dense.items,
        np.where(is_unseen, dense.scores, -np.inf),
    )
    assert collect_as_dict(result, "user_id", "n_candidates") == dict(
        zip(dense.users, is_unseen.sum(axis=1))
    )
    assert is_unseen.sum(axis=1).min() < 10


def test_scoring_drops_cold_start_requests(spark, odd_dir, dense):
    seen_pairs = set(
        connect_duckdb(odd_dir)
        .sql("SELECT user_id, artist_id FROM clean_rows")
        .fetchall()
    )
    requests = (
        connect_duckdb(odd_dir)
        .sql("SELECT request_id, user_id, artist_id FROM score_requests")
        .fetchall()
    )
    expected = [
        (*row, row[1:] in seen_pairs, dense.score_of[row[1:]])
        for row in requests
        if row[1:] in dense.score_of
    ]
    assert_same_rows(
        collect_sorted_rows(recommend.als_score_pairs(spark, odd_dir)), expected, 1e-3
    )


def test_cold_start_users_fall_back_to_popularity_and_failed_run_preserves_output(
    spark, odd_dir, dense, tmp_path, monkeypatch
):
    result = recommend.recommend_with_fallback(spark, odd_dir, str(tmp_path))
    has_request = dense.users != 700
    popularity = dense.weights.sum(axis=0) / dense.weights.sum()
    assert_top_k_lists(
        collect_user_lists(result.where("source = 'model'")),
        dense.users[has_request],
        dense.items,
        dense.scores[has_request],
    )
    assert_top_k_lists(
        collect_user_lists(result.where("source = 'popularity'")),
        [900, 901],
        dense.items,
        np.array([popularity] * 2),
    )

    failing_df = result.withColumn(
        "score", expr("if(user_id = 900, raise_error('stopped'), score)")
    )
    monkeypatch.setattr(serving, "items_with_fallback", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="stopped"):
        recommend.recommend_with_fallback(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(
        VersionedStore(spark, str(tmp_path)).read("lists")
    ) == collect_sorted_rows(result)


def test_similar_artists_are_ranked_by_cosine_similarity(spark, odd_dir, dense):
    unit_vectors = dense.item_vectors / np.linalg.norm(
        dense.item_vectors, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    result = recommend.similar_artists_by_factors(spark, odd_dir)
    assert_top_k_lists(
        result.drop("n_listeners").collect(), dense.items, dense.items, similarities
    )
    assert collect_as_dict(result, "artist_id", "n_listeners") == dict(
        zip(dense.items, (dense.weights > 0).sum(axis=0))
    )


def test_exposure_counts_top_k_appearances_per_artist(spark, odd_dir, dense):
    n_lists = np.bincount(
        np.argsort(-dense.scores, kind="stable")[:, :10].ravel(),
        minlength=len(dense.items),
    )
    play_counts = dense.weights.sum(axis=0)
    expected = zip(
        dense.items,
        (dense.weights > 0).sum(axis=0),
        play_counts / play_counts.sum(),
        n_lists,
        n_lists / n_lists.sum(),
    )
    assert_same_rows(
        collect_sorted_rows(recommend.recommendation_exposure(spark, odd_dir)),
        list(expected),
    )


def test_returns_top_k_parts_per_customer(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    dense = build_dense_reference(
        purchase_pairs(tables.read("orders"), tables.read("lineitem")).drop("n_lines")
    )
    result = recommend.purchase_recommendations(spark, odd_dir)
    assert_top_k_lists(
        result.select("user_id", "rank", "item_id", "score").collect(),
        dense.users,
        dense.items,
        dense.scores,
    )
    assert collect_as_dict(result, "user_id", "n_bought") == dict(
        zip(dense.users, (dense.weights > 0).sum(axis=1))
    )


def test_approximate_recommendations_have_exact_scores_and_high_recall(
    spark, medium_dir, tmp_path
):
    result = (
        recommend.approx_recommend_for_users(spark, medium_dir, str(tmp_path))
        .orderBy("user_id", "rank")
        .toPandas()
    )
    model = FactorModel.load(spark, str(tmp_path))
    (users, user_vectors), (items, item_vectors) = collect_factor_matrix(
        model.users
    ), collect_factor_matrix(model.items)
    scores = user_vectors @ item_vectors.T
    expected_scores = np.take_along_axis(
        scores, np.searchsorted(items, result.artist_id).reshape(len(users), 10), axis=1
    )
    np.testing.assert_allclose(result.score, expected_scores.ravel(), atol=1e-9)
    assert not result.duplicated(["user_id", "artist_id"]).any()
    assert (expected_scores >= np.sort(scores)[:, [-10]]).mean() > 0.95


def test_taste_segments_cluster_normalized_user_vectors(spark, odd_dir, dense):
    result = structure.taste_segments(spark, odd_dir).orderBy("user_id").toPandas()
    unit_vectors = np.stack(result.direction)
    expected = dense.user_vectors / np.linalg.norm(
        dense.user_vectors, axis=1, keepdims=True
    )
    np.testing.assert_allclose(unit_vectors, expected, atol=1e-4)
    segments = sorted(set(result.segment))
    centroids = np.array(
        [unit_vectors[result.segment == segment].mean(axis=0) for segment in segments]
    )
    assert set(segments) <= set(range(10))
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).min(axis=1),
        atol=1e-3,
    )
    assert (result.distance**2).sum() < 0.8 * (
        (unit_vectors - unit_vectors.mean(axis=0)) ** 2
    ).sum()
