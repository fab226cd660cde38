"""Tests that long-running jobs limit shuffle volume and clean up intermediate data."""

import re
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, input_file_name

from earshot.functions.randomness import random_vector
from earshot.models.explanations import explain_lists
from earshot.models.factors import FactorModel, TrainingSettings
from earshot.models.serving import recommend_unseen_items, recommend_users
from earshot.models.training import Trainer, fit
from earshot.operators import spectrum
from earshot.operators.cleaning import (
    clean_pairs,
    sum_weights_by_pair,
    prepare_training_pairs,
    prepare_training_rows,
)
from earshot.operators.link_blocks import LinkBlocks, Shape
from earshot.plans.recommend import recommend_unseen
from earshot.session import BLOCK_LIMIT_SETTING, GROUP_LIMIT_SETTING
from earshot.sources.scratch import materialize, settled, shared_folder
from earshot.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_factor_matrix,
    collect_sorted_rows,
    sum_shuffle_metric,
)

FAST_SETTINGS = TrainingSettings(factor_rank=3, max_iter=1)


@pytest.fixture(scope="module")
def histories(spark):
    pairs = spark.range(30).selectExpr(
        "id AS user_id", "explode(sequence(id, 2 * id)) AS item_id"
    )
    return materialize(
        pairs.selectExpr("*", "1 + pmod(hash(user_id, item_id), 99) AS weight")
    )


@pytest.fixture(scope="module")
def model(histories):
    return fit(histories, FAST_SETTINGS)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return written_dfs


def filter_snapshot_tables(dfs):
    return [
        df for df in dfs if any("user_scrobbles" in file for file in df.inputFiles())
    ]


def scratch_tables(spark):
    return set(
        Path(urlparse(shared_folder(spark)).path).glob("earshot-scratch-*/table-*")
    )


def shuffle_files(spark):
    local_dirs = spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_reused_blocks_shuffle_only_vectors(spark):
    columns = "id div 20 AS user_id", "id % 20 AS item_id", "1 + id AS weight"
    pairs = materialize(spark.range(60_000).selectExpr(*columns))
    shape = Shape.of(pairs)
    blocks = LinkBlocks(pairs, "user", shape, reused=True)
    items = materialize(
        shape.routes(pairs, "user").selectExpr("*", "array(1.0d) AS features")
    )
    sums = blocks.sum_partners(items, 1)
    assert 0 < sum_shuffle_metric(sums) < 10_000
    assert sums.count() == 3_000
    blocks.release()


def test_each_user_is_routed_to_one_block_for_all_hot_items(spark, configure):
    configure({GROUP_LIMIT_SETTING: "5000"})
    item_expr = "explode(array_append(sequence(id % 2, 19, 2), 20L)) AS item_id"
    pairs = materialize(
        spark.range(6_000).selectExpr("id AS user_id", item_expr, "1 AS weight")
    )
    shape = Shape.of(pairs)
    assert shape.routes(pairs, "item").filter("size(routes) = 1").count() == 6_000


def test_svd_iterations_clean_up_shuffle_files(spark, monkeypatch):
    original_step = spectrum._grown
    leaked_file_counts = []

    def spy_step(*args):
        files_before = shuffle_files(spark)
        result = original_step(*args)
        deadline = time.monotonic() + 3
        # Spark deletes shuffle files asynchronously.
        while shuffle_files(spark) - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        leaked_file_counts.append(len(shuffle_files(spark) - files_before))
        return result

    monkeypatch.setattr(spectrum, "_grown", spy_step)
    spectrum.singular_values(
        spark.range(40).selectExpr("id div 4 AS user_id", "id % 7 AS item_id"), k=2
    )
    assert set(leaked_file_counts) == {0}


def test_explanations_shuffle_score_terms_only_for_hot_users(
    spark, histories, model, configure
):
    recs = spark.range(60).selectExpr(
        "id div 2 AS user_id", "int(1 + id % 2) AS rank", "9 * (id % 2) AS item_id"
    )
    explanations = explain_lists(model, histories, model.transform(recs))
    assert sum_shuffle_metric(explanations, "shuffleRecordsWritten") <= 60 + 30
    configure({GROUP_LIMIT_SETTING: "10"})
    assert_same_rows(
        collect_sorted_rows(explain_lists(model, histories, model.transform(recs))),
        collect_sorted_rows(explanations),
        1e-7,
    )


def test_loss_computation_does_not_shuffle_pairs(histories, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trainer = Trainer(histories)
    (iteration,) = trainer.iterate(trainer.start(FAST_SETTINGS), FAST_SETTINGS, 1)
    assert iteration.losses(trainer.pairs).first().n_pairs == histories.count()
    assert (
        sum_shuffle_metric(iteration.losses(trainer.pairs), "shuffleRecordsWritten")
        < 30
    )


def test_unseen_recommendations_avoid_shuffle_by_pair_for_short_histories(
    histories, model
):
    recs = recommend_unseen_items(model, histories, 5)
    assert not re.search(r"hashpartitioning\([^)]*item_id", final_plan(recs))
    assert recs.join(histories, ["user_id", "item_id"], "anti").count() == 30 * 5


def test_shuffled_vectors_are_lossless_and_smaller_than_raw_floats(spark):
    ids = spark.range(10_000, numPartitions=1)
    blocks = LinkBlocks(
        materialize(ids.selectExpr("id AS user_id", "id AS item_id", "1 AS weight")),
        "user",
    )
    items = ids.selectExpr("id AS item_id", "array(0) AS routes")
    items = items.withColumn("features", random_vector(10, col("item_id")))
    sums = blocks.sum_partners(items, 10)
    assert (
        sum_shuffle_metric(sums)
        - sum_shuffle_metric(blocks.sum_partners(items.filter("item_id = 0"), 10))
        < 10_000 * 10 * 4
    )
    decoded_vectors = {
        row.user_id: np.frombuffer(row.features).tolist() for row in sums.collect()
    }
    assert decoded_vectors == {row.item_id: row.features for row in items.collect()}


@pytest.mark.parametrize("group_limit", ["100", "12"])
def test_low_rank_uses_fewer_blocks_without_changing_model(
    histories, model, configure, monkeypatch, group_limit
):
    configure({BLOCK_LIMIT_SETTING: "12", GROUP_LIMIT_SETTING: group_limit})
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr("earshot.operators.link_blocks.MIN_LINKS_PER_BLOCK", 1)
    monkeypatch.setattr("earshot.operators.link_blocks.LINKS_PER_SLICE", 20)
    trainer = Trainer(histories, FAST_SETTINGS.factor_rank)
    assert (
        trainer.start(FAST_SETTINGS).select(explode("routes")).distinct().count() <= 8
    )
    assert collect_factor_matrix(trainer.fit_once(FAST_SETTINGS).users)[
        1
    ] == pytest.approx(collect_factor_matrix(model.users)[1], abs=1e-5)


def test_default_fit_does_not_write_score_columns(histories, written):
    fit(histories, FAST_SETTINGS)
    assert {"features", "own_score", "swap"} & {
        name for df in written for name in df.columns
    } == {"features"}


def test_settled_output_is_smaller_than_materialize_output(spark):
    pairs = spark.range(100_000).selectExpr(
        *(f"pmod(xxhash64(id, {n}), {n}) AS x{n}" for n in (200, 9_000, 50_000))
    )
    default_bytes, compact_bytes = (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in write_fn(pairs).inputFiles()
        )
        for write_fn in (materialize, settled)
    )
    assert compact_bytes < 0.8 * default_bytes


def test_cleaning_and_aggregation_use_one_shuffle_with_map_side_deduplication(
    spark, odd_dir
):
    counts = Tables(spark, odd_dir).counts()
    skewed_counts = counts.union(
        spark.range(50_000, numPartitions=1).selectExpr("1L", "2L", "3L")
    )
    pairs = sum_weights_by_pair(prepare_training_rows(skewed_counts))
    assert collect_sorted_rows(pairs) == collect_sorted_rows(clean_pairs(skewed_counts))
    assert sum_shuffle_metric(pairs, "shuffleRecordsWritten") <= counts.count() + 5


def test_unseen_recommendations_do_not_shuffle_individual_interactions_or_candidates(
    spark, histories, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts = histories.selectExpr(
        "user_id", "item_id AS artist_id", "bigint(weight) AS scrobbles"
    )
    counts.write.parquet(f"{tmp_path}/user_scrobbles.parquet")
    recs = recommend_unseen(spark, str(tmp_path), settings=FAST_SETTINGS)
    assert sum_shuffle_metric(recs, "shuffleRecordsWritten") < 2 * 30
    assert [(row[0], row[-1]) for row in collect_sorted_rows(recs)] == [
        (user, 58 - user) for user in range(30) for _ in range(10)
    ]


def test_stored_pairs_are_partitioned_by_user_and_split_hot_users(
    spark, configure, monkeypatch
):
    configure({GROUP_LIMIT_SETTING: "1000"})
    for name in ("MIN_ROWS_PER_TASK", "MAX_ROWS_PER_TASK"):
        monkeypatch.setattr(f"earshot.operators.cleaning.{name}", 1_000)
    counts = spark.range(8_000).selectExpr(
        "if(id < 4000, id % 200, 200) AS user_id", "id AS item_id", "1 AS weight"
    )
    trainer = Trainer(prepare_training_pairs(counts), summed=True)
    users = [
        row[0]
        for row in trainer.pairs.select("user_id", input_file_name())
        .distinct()
        .collect()
    ]
    trainer.release()
    assert sorted(users) == [*range(200), *[200] * 8]


def test_training_pairs_match_groupby_without_shuffling_individual_rows(spark, odd_dir):
    skewed_counts = (
        Tables(spark, odd_dir)
        .counts()
        .union(spark.range(40_000, numPartitions=2).selectExpr("1L", "2L", "3L"))
    )
    expected = (
        prepare_training_rows(skewed_counts)
        .groupBy("user_id", "item_id")
        .agg(F.sum("weight"), count("*"))
    )
    assert collect_sorted_rows(
        prepare_training_pairs(skewed_counts)
    ) == collect_sorted_rows(expected)
    assert (
        sum_shuffle_metric(
            prepare_training_pairs(skewed_counts), "shuffleRecordsWritten"
        )
        < 10
    )


@pytest.mark.parametrize(
    ("user", "item", "n_blocks"), [("id div 40", "id % 40", 2), ("id", "id", 6)]
)
def test_block_count_scales_with_distinct_neighbors(
    spark, configure, monkeypatch, user, item, n_blocks
):
    configure({BLOCK_LIMIT_SETTING: "100"})
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr("earshot.operators.link_blocks.MIN_LINKS_PER_BLOCK", 1)
    trainer = Trainer(
        spark.range(1_600).selectExpr(
            f"{user} AS user_id", f"{item} AS item_id", "1 AS weight"
        ),
        10,
    )
    assert (
        trainer.start(FAST_SETTINGS).select(explode("routes")).distinct().count()
        == n_blocks
    )
    trainer.release()


def test_factors_are_initialized_within_blocks_without_shuffle(
    histories, model, written, monkeypatch
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 3)
    monkeypatch.setattr("earshot.operators.link_blocks.MIN_LINKS_PER_BLOCK", 1)
    trainer = Trainer(histories)
    written.clear()
    assert collect_factor_matrix(trainer.fit(FAST_SETTINGS).items)[1] == pytest.approx(
        collect_factor_matrix(model.items)[1], abs=1e-6
    )
    assert sum_shuffle_metric(written[0]) == 0
    trainer.release()


def test_serving_item_subset_does_not_shuffle_all_users(spark):
    entities = spark.range(20_000, numPartitions=2).selectExpr(
        "if(id < 5, 'item', 'user') AS kind", "id"
    )
    model = FactorModel(
        materialize(entities.withColumn("features", random_vector(3, col("id")))),
        FAST_SETTINGS,
    )
    subset_recs = recommend_users(model, 10, spark.range(3).toDF("item_id"))
    all_recs = recommend_users(model, 10)
    assert collect_sorted_rows(subset_recs) == collect_sorted_rows(all_recs)[:30]
    assert sum_shuffle_metric(subset_recs) < sum_shuffle_metric(all_recs) / 20
