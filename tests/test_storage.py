"""Tests for versioned stores, scratch storage and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from earshot.operators.cleaning import ValidationError
from earshot.sources.scratch import materialize, release, scratch_scope, shared_folder
from earshot.sources.store import VersionedStore
from earshot.sources.tables import Tables


def get_table_folder(df):
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def overlapping_batches(df, column):
    """Split the rows into out-of-order, partly overlapping batches, one of which is duplicated."""
    return [
        df.filter(f"pmod(xxhash64({column}), 5) IN {buckets}")
        for buckets in [(3, 4), (0, 1, 3), (3, 4), (2, 0)]
    ]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.commit(replace={"a": spark.range(1), "b": spark.range(2)}, info={"note": 1})
    with pytest.raises(PySparkException):
        store.commit(
            replace={
                "a": spark.range(5),
                "b": spark.range(5).selectExpr("1 div (id - 3) AS id"),
            }
        )

    def fail_validation(_):
        raise ValidationError

    with pytest.raises(ValidationError):
        store.commit(
            replace={"a": spark.range(5)}, info={"note": 2}, check=fail_validation
        )
    reopened = VersionedStore(spark, str(tmp_path))
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.info) == (
        1,
        2,
        {"note": 1},
    )
    assert reopened.unused_folders()
    assert not set(reopened.unused_folders()) & {
        *reopened.folders("a"),
        *reopened.folders("b"),
    }


def test_commit_preserves_old_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    store = VersionedStore(spark, str(tmp_path))
    for n in (1, 2):
        store.commit(replace={"a": spark.range(n)})
    assert [
        VersionedStore(spark, str(tmp_path), version=n).read("a").count()
        for n in store.versions()
    ] == [1, 2]
    assert spark.read.parquet(*store.folders("a")).count() == 2
    assert (tmp_path / "mine.txt").read_text() == "kept"
    with pytest.raises(LookupError):
        store.read("b")


def test_stale_writer_cannot_overwrite_committed_version(spark, tmp_path):
    writer = VersionedStore(spark, str(tmp_path))
    stale_writer = VersionedStore(spark, str(tmp_path))
    writer.commit(info={"by": 1})
    with pytest.raises(FileExistsError):
        stale_writer.commit(info={"by": 2})
    assert VersionedStore(spark, str(tmp_path)).info == {"by": 1}


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark, small_dir):
    materialized_df = materialize(spark.range(3))
    source_df = Tables(spark, small_dir).counts()
    with scratch_scope():
        assert materialize(materialized_df) is materialized_df
        scoped_folder = get_table_folder(materialize(spark.range(3)))
    assert scoped_folder.is_relative_to(urlsplit(shared_folder(spark)).path)
    assert not scoped_folder.exists()
    assert materialized_df.count() == 3
    release(materialized_df, source_df)
    assert not get_table_folder(materialized_df).exists()
    assert source_df.count()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_replaced_table_preserves_special_column_names(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    df = spark.createDataFrame([("own", 1, 2)], ["commit", "a.b", "c`d"])
    store.commit(replace={"rows": df})
    assert [row.asDict() for row in store.read("rows").collect()] == [
        {"commit": "own", "a.b": 1, "c`d": 2}
    ]
