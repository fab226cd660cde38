"""Tests that interrupted streaming jobs resume and produce the same result as a single batch run."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from earshot.models.serving import recommend_users
from earshot.plans import jobs
from earshot.sources.store import VersionedStore
from earshot.streaming.ingest import CountIngest
from tests.support import count_scanned_rows

MERGED_COUNTS_SQL = """
    FROM clean_rows UNION ALL
    SELECT user_id, artist_id, 1 FROM (SELECT DISTINCT * FROM plays)
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL"""

# Selects the plays for the first replay; the rest arrive when the job is rerun.
MOST_PLAYS_FILTER = "play_id % 7 != 0"


def run_with_restarts(job_factory, stream, monkeypatch):
    """Fail the job just before the second micro-batch commits, then just after, then run it to completion."""
    original_commit = VersionedStore.commit
    for fail_after_commit in (False, True):

        def failing_commit(store, fail_after_commit=fail_after_commit, **kwargs):
            is_second_batch = kwargs.get("info", {}).get("batch_id") == 1
            if fail_after_commit or not is_second_batch:
                original_commit(store, **kwargs)
            if is_second_batch:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedStore, "commit", failing_commit)
            job_factory().catch_up(stream)
    job = job_factory()
    result = job.catch_up(stream)
    assert job.store.info["batch_id"] >= 2
    return result


def test_small_batch_scans_small_fraction_of_state(spark, tmp_path):
    job = CountIngest(spark, str(tmp_path))
    state_df = spark.range(1_500_000).selectExpr(
        "xxhash64(id % 500000) AS user_id", "id AS item_id", "1L AS weight"
    )
    job.store.commit(replace={"counts": state_df})
    matched_df = job.stored(
        "counts", spark.range(3).selectExpr("xxhash64(id) AS user_id")
    )
    assert len(matched_df.collect()) == 9
    assert count_scanned_rows(matched_df) <= 60_000
