"""Tests for factor model training, fold-in and checkpoint recovery, checked against dense NumPy references."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from earshot.models import least_squares
from earshot.models.factors import FactorModel, TrainingSettings
from earshot.models.least_squares import fold_in
from earshot.models.training import Trainer, fit, train_with_checkpoints
from earshot.operators.cleaning import clean_pairs
from earshot.session import GROUP_LIMIT_SETTING
from earshot.sources.scratch import materialize
from earshot.sources.tables import Tables
from tests.dense import solve_weighted_ridge, compute_loss_terms, weight_matrix
from tests.support import assert_same_rows, collect_factor_matrix, collect_sorted_rows

TUNED_SETTINGS = TrainingSettings(factor_rank=4, alpha=3.0, reg_param=0.2, max_iter=2)


@pytest.fixture(scope="module")
def pairs(spark, odd_dir):
    return materialize(clean_pairs(Tables(spark, odd_dir).counts()))


@pytest.fixture(scope="module")
def model(pairs):
    return fit(pairs, TUNED_SETTINGS)


def test_user_vectors_minimize_loss_with_64_bit_ids(pairs, model):
    (users, user_vectors), (items, item_vectors) = collect_factor_matrix(
        model.users
    ), collect_factor_matrix(model.items)
    assert {-(2**63), 2**63 - 1} <= set(users) & set(items)
    weights = weight_matrix(pairs.collect(), users, items)
    assert user_vectors == pytest.approx(
        solve_weighted_ridge(weights, item_vectors, TUNED_SETTINGS), abs=1e-4
    )


def test_model_depends_on_seed_but_not_input_partitioning(pairs, model):
    assert_same_rows(
        collect_sorted_rows(fit(pairs.repartition(5), TUNED_SETTINGS).vectors),
        collect_sorted_rows(model.vectors),
        1e-3,
    )
    assert not np.allclose(
        collect_factor_matrix(fit(pairs, replace(TUNED_SETTINGS, seed=1)).items)[1],
        collect_factor_matrix(model.items)[1],
    )


def test_model_is_independent_of_block_partitioning(
    pairs, model, configure, monkeypatch
):
    configure({GROUP_LIMIT_SETTING: "7"})
    monkeypatch.setattr("earshot.operators.link_blocks.MIN_LINKS_PER_BLOCK", 10)
    small_block_model = fit(pairs, TUNED_SETTINGS)
    assert collect_factor_matrix(small_block_model.users)[1] == pytest.approx(
        collect_factor_matrix(model.users)[1], abs=1e-6
    )
    assert collect_factor_matrix(small_block_model.items)[1] == pytest.approx(
        collect_factor_matrix(model.items)[1], abs=1e-6
    )


def test_training_matches_dense_als_when_hot_keys_are_split(pairs, configure):
    configure({GROUP_LIMIT_SETTING: "10"})
    trainer = Trainer(pairs)
    users, user_vectors = collect_factor_matrix(trainer.start(TUNED_SETTINGS))
    weights = weight_matrix(
        pairs.collect(), users, sorted({row.item_id for row in pairs.collect()})
    )
    stages = trainer.fit_stages(TUNED_SETTINGS, [1, 3])
    for iteration in (1, 2, 3):
        item_vectors = solve_weighted_ridge(weights.T, user_vectors, TUNED_SETTINGS)
        user_vectors = solve_weighted_ridge(weights, item_vectors, TUNED_SETTINGS)
        if iteration != 2:
            model = next(stages)
            assert model.settings == replace(TUNED_SETTINGS, max_iter=iteration)
            assert collect_factor_matrix(model.items)[1] == pytest.approx(
                item_vectors, abs=1e-4
            )
            assert collect_factor_matrix(model.users)[1] == pytest.approx(
                user_vectors, abs=1e-4
            )


@pytest.mark.parametrize(
    "row",
    [(None, 1, 1.0), (1, None, 1.0), (2, 2, None), (2, 2, 0.0), (2, 2, float("nan"))],
)
def test_fit_rejects_invalid_rows(spark, row):
    with pytest.raises(ValueError, match="clean_rows"):
        fit(
            spark.createDataFrame(
                [(1, 1, 1.0), row], "user_id long, item_id long, weight double"
            )
        )


@pytest.mark.parametrize("weight", [3 * 10**9, 10**13, 9 * 10**18])
def test_training_is_numerically_stable_with_extreme_weights(spark, pairs, weight):
    outliers_df = spark.createDataFrame(
        [(1, 555, weight), (556, 17, weight), (557, 557, weight)], pairs.schema
    )
    model = fit(pairs.union(outliers_df), TUNED_SETTINGS)
    assert np.isfinite(
        np.vstack(
            [
                collect_factor_matrix(model.users)[1],
                collect_factor_matrix(model.items)[1],
            ]
        )
    ).all()
    assert [
        row.score for row in model.transform(outliers_df).collect()
    ] == pytest.approx([1, 1, 1], abs=0.01)


@pytest.mark.usefixtures("either_grouping")
def test_confidence_is_not_clipped_for_large_weights(spark, pairs, tmp_path):
    rows = [
        *pairs.collect(),
        *((1, item, 10**12 * (1 + item % 5)) for item in range(550, 556)),
        (2, 17, 10**12),
    ]
    final_metrics = max(
        train_with_checkpoints(
            spark.createDataFrame(rows, pairs.schema), str(tmp_path), TUNED_SETTINGS
        ).collect()
    )
    saved_model = FactorModel.load(spark, str(tmp_path))
    assert (final_metrics.fit_loss, final_metrics.penalty) == pytest.approx(
        compute_loss_terms(rows, saved_model), rel=1e-8
    )
    (users, user_vectors), (items, item_vectors) = collect_factor_matrix(
        saved_model.users
    ), collect_factor_matrix(saved_model.items)
    expected = solve_weighted_ridge(
        weight_matrix(rows, users, items), item_vectors, TUNED_SETTINGS
    )
    assert user_vectors == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("alpha", [0.0, 30.0])
@pytest.mark.parametrize("degree", [1, 7, 49, 50, 80])
def test_solver_is_exact_and_system_size_is_min_of_degree_and_rank(
    monkeypatch, degree, alpha
):
    rng = np.random.default_rng(degree)
    settings = TrainingSettings(factor_rank=50, alpha=alpha, reg_param=0.1)
    item_vectors = rng.normal(size=(200, 50))
    weights = np.zeros((1, 200))
    weights[0, :degree] = rng.integers(1, 5_000, degree)
    expected = solve_weighted_ridge(weights, item_vectors, settings)
    gram = item_vectors.T @ item_vectors
    original_solve = np.linalg.solve
    system_sizes = []
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.append(lhs.shape[1]) or original_solve(lhs, rhs),
    )
    actual = least_squares._solve_from_pairs(
        gram,
        np.linalg.eigh(gram),
        settings,
        item_vectors[None, :degree],
        weights[:, :degree],
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    assert system_sizes == [min(degree, 50)]


def test_transform_scores_by_dot_product_and_drops_cold_start_pairs(spark, model):
    requests_df = spark.createDataFrame(
        [(1, 17), (1, 17), (1, 999), (999, 17), (None, 17)],
        "user_id long, item_id long",
    )
    user = model.users.filter("user_id = 1").first()
    item = model.items.filter("item_id = 17").first()
    scored_df = model.transform(requests_df, "prediction")
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [np.dot(user.features, item.features)] * 2
    )


def test_save_load_round_trip_preserves_settings_and_scores(
    spark, pairs, model, tmp_path
):
    model.save(str(tmp_path))
    reloaded = FactorModel.load(spark, str(tmp_path))
    assert reloaded.settings == TUNED_SETTINGS
    assert collect_sorted_rows(reloaded.transform(pairs)) == collect_sorted_rows(
        model.transform(pairs)
    )


@pytest.mark.usefixtures("either_grouping")
def test_fold_in_reproduces_trained_user_vectors(spark, pairs, model):
    cold_start_df = spark.createDataFrame([(1, 999, 5), (998, 999, 5)], pairs.schema)
    folded_df = fold_in(model, pairs.union(cold_start_df))
    assert collect_factor_matrix(folded_df)[1] == pytest.approx(
        collect_factor_matrix(model.users)[1], abs=1e-4
    )
    expected_df = (
        model.transform(pairs)
        .groupBy("user_id")
        .agg(count("*"), F.sum("weight"), avg("score"))
    )
    assert_same_rows(
        collect_sorted_rows(folded_df.drop("features")),
        collect_sorted_rows(expected_df),
        1e-3,
    )


def test_reported_loss_matches_dense_loss_at_each_checkpoint(spark, pairs, tmp_path):
    losses = (
        train_with_checkpoints(pairs, str(tmp_path), TUNED_SETTINGS)
        .orderBy("iteration")
        .collect()
    )
    for row in losses:
        saved_model = FactorModel.load(spark, str(tmp_path), version=row.iteration)
        assert (row.fit_loss, row.penalty) == pytest.approx(
            compute_loss_terms(pairs.collect(), saved_model), rel=1e-5
        )
        assert (row.n_pairs, row.loss) == (
            pairs.count(),
            pytest.approx(row.fit_loss + row.penalty),
        )
    assert losses[0].loss > losses[1].loss


def test_resumed_training_matches_uninterrupted_run(
    spark, pairs, tmp_path, monkeypatch
):
    uninterrupted_path = str(tmp_path / "whole")
    interrupted_path = str(tmp_path / "stopped")
    expected = collect_sorted_rows(
        train_with_checkpoints(pairs, uninterrupted_path, TUNED_SETTINGS)
    )
    original_solve = least_squares.solve
    calls = []

    def fail_on_fourth_call(*args):
        calls.append(args)
        if len(calls) == 4:
            raise InterruptedError
        return original_solve(*args)

    monkeypatch.setattr(least_squares, "solve", fail_on_fourth_call)
    with pytest.raises(InterruptedError):
        train_with_checkpoints(pairs, interrupted_path, TUNED_SETTINGS)
    assert_same_rows(
        collect_sorted_rows(
            train_with_checkpoints(pairs, interrupted_path, TUNED_SETTINGS)
        ),
        expected,
        1e-6,
    )
    assert len(calls) == 6
    assert_same_rows(
        *(
            collect_sorted_rows(FactorModel.load(spark, path).vectors)
            for path in (interrupted_path, uninterrupted_path)
        ),
        1e-4,
    )


def test_checkpoints_are_not_reused_when_training_data_changes(pairs, tmp_path):
    single_iter_settings = replace(TUNED_SETTINGS, max_iter=1)
    subset_df = pairs.filter("user_id != 1")
    train_with_checkpoints(pairs, str(tmp_path), single_iter_settings)
    assert [
        row.n_pairs
        for row in train_with_checkpoints(
            subset_df, str(tmp_path), single_iter_settings
        ).collect()
    ] == [subset_df.count()]
