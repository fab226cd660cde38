"""Tests for data profiling: sketch size, estimate error bounds and cleaning validation."""

import math

import pytest

from earshot.operators import sketches
from earshot.operators.cleaning import ValidationError, check_same_members
from earshot.sources.tables import Tables
from tests.support import collect_sorted_rows


def test_audience_sketch_size_is_bounded_at_high_cardinality(spark):
    plays = spark.range(600_000).selectExpr(
        "id div 2 AS user_id",
        "1L AS item_id",
        "timestamp_seconds(id % 3 * 86400) AS received_at",
    )
    daily_sketches = sketches.daily_audience_sketches(plays)
    assert max(len(row.sketch) for row in daily_sketches.collect()) < 17_000
    assert collect_sorted_rows(sketches.rolling_audience(daily_sketches))[-1][2:] == (
        3,
        pytest.approx(300_000, rel=0.03),
    )


def test_validation_fails_when_cleaning_drops_an_artist(spark, odd_dir):
    counts = Tables(spark, odd_dir).counts()
    with pytest.raises(ValidationError):
        check_same_members(counts, counts.filter("item_id IS NOT NULL"))
