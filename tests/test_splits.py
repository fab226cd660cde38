"""Tests for holdout splits and negative sampling: sizes, uniformity and reproducibility."""

import pytest
from pyspark.sql.functions import col, lit

from earshot.functions.randomness import shuffled_position
from earshot.operators.cleaning import clean_rows
from earshot.plans import prepare
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    scalar,
)

# Maps a user's row count to the expected (train, dev, test) split sizes.
SIZES = {
    1: (1, 0, 0),
    4: (4, 0, 0),
    5: (4, 1, 0),
    10: (9, 1, 0),
    11: (9, 2, 0),
    20: (18, 2, 0),
    21: (18, 1, 2),
    30: (27, 1, 2),
    31: (27, 2, 2),
    50: (45, 2, 3),
}


def make_interactions_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, weight long")


def make_identical_histories(spark, n_users, n_items):
    return (
        spark.range(n_users)
        .selectExpr("id AS user_id", f"explode(sequence(1L, {n_items})) AS item_id")
        .withColumn("weight", col("item_id"))
    )


def assert_uniform(counts, n_classes):
    """Assert that the chi-squared statistic is less than about five standard deviations above its mean."""
    expected = counts.total() / n_classes
    assert len(counts) == n_classes
    assert (
        sum((n - expected) ** 2 / expected for n in counts.values())
        < n_classes + 5 * (2 * n_classes) ** 0.5
    )


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1_000])
def test_shuffled_positions_form_a_permutation(spark, size):
    positions_df = spark.range(size).select(shuffled_position(col("id"), size, lit(5)))
    assert collect_sorted_rows(positions_df) == [
        (position,) for position in range(size)
    ]


@pytest.mark.usefixtures("either_grouping")
def test_negatives_are_distinct_unseen_and_capped_at_eligible_count(spark, odd_dir):
    negatives_df = prepare.sample_negatives(spark, odd_dir)
    connection = connect_duckdb(odd_dir, drawn=negatives_df)
    connection.execute("""
        CREATE VIEW eligible AS FROM (SELECT DISTINCT user_id FROM clean_rows)
        CROSS JOIN (SELECT DISTINCT artist_id FROM artist_catalog WHERE artist_id IS NOT NULL)
        ANTI JOIN clean_rows USING (user_id, artist_id)""")
    expected_sql = """
        SELECT user_id, unnest(range(1, least(n_positives, n_eligible) + 1)) AS draw_no, n_positives, n_eligible
        FROM (SELECT user_id, count(*) AS n_positives FROM clean_rows GROUP BY ALL)
        JOIN (SELECT user_id, count(*) AS n_eligible FROM eligible GROUP BY ALL) USING (user_id)"""
    assert_matches_sql(negatives_df.drop("artist_id"), connection, expected_sql)
    assert not connection.sql(
        "SELECT user_id, artist_id FROM drawn EXCEPT ALL FROM eligible"
    ).fetchall()
    assert scalar(connection, "SELECT bool_or(n_eligible < n_positives) FROM drawn")
