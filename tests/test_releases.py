"""Tests for model serving, recommendation explanations and model releases, checked against dense NumPy references."""

import numpy as np
import pytest

from earshot.models.factors import FactorModel, TrainingSettings
from earshot.plans import load_job_sql, release
from earshot.sources.store import VersionedStore
from tests.dense import assert_top_k_lists, weight_matrix
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_factor_matrix,
    collect_sorted_rows,
)

FAST_SETTINGS = TrainingSettings(factor_rank=4, alpha=2.0, max_iter=2)

RELEASE_VIEWS = """
    CREATE VIEW dated AS
        SELECT DISTINCT *, received_at > (SELECT max(received_at) FROM plays) - INTERVAL 168 HOUR AS held
        FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL;
    CREATE VIEW live AS SELECT DISTINCT user_id, artist_id FROM clean_rows;
    CREATE VIEW candidate AS FROM live UNION SELECT user_id, artist_id FROM dated WHERE NOT held;
    CREATE VIEW positives AS SELECT user_id, artist_id FROM dated EXCEPT FROM candidate;
    CREATE VIEW negatives AS SELECT user_id, artist_id FROM score_requests
        EXCEPT FROM live EXCEPT SELECT user_id, artist_id FROM plays"""

RELEASE_AUC = """
    WITH scored AS (
        SELECT user_id, is_positive, list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS score
        FROM (SELECT *, true AS is_positive FROM positives UNION ALL SELECT *, false FROM negatives)
        JOIN vectors u ON u.kind = 'user' AND u.id = user_id JOIN vectors a ON a.kind = 'item' AND a.id = artist_id
        WHERE user_id IN (SELECT user_id FROM live) AND artist_id IN (SELECT artist_id FROM live)
    ), users AS (
        SELECT count(*) AS n, avg((p.score > n.score)::INT) AS auc
        FROM scored p JOIN scored n USING (user_id) WHERE p.is_positive AND NOT n.is_positive GROUP BY user_id
    )
    SELECT count(*), sum(n), avg(auc) FROM users"""


def collect_model_factors(model):
    return *collect_factor_matrix(model.users), *collect_factor_matrix(model.items)


def test_release_publishes_higher_auc_model_and_is_atomic(
    spark, small_dir, tmp_path, monkeypatch
):
    report_rows = sorted(
        release.retrain_and_publish(
            spark, small_dir, str(tmp_path), settings=FAST_SETTINGS
        ).collect()
    )
    (candidate, live), published_recs = report_rows, collect_sorted_rows(
        VersionedStore(spark, f"{tmp_path}/serving").read("lists")
    )
    assert (
        candidate.is_published
        == (candidate.mean_auc > live.mean_auc)
        != live.is_published
    )
    for row in report_rows:
        model = FactorModel.load(spark, f"{tmp_path}/{row.model}")
        (connection := connect_duckdb(small_dir, vectors=model.vectors)).execute(
            RELEASE_VIEWS
        )
        train_rows = connection.sql(f"SELECT *, 1 FROM {row.model}").fetchall()
        assert_same_rows(
            [row[1:5]], [(len(train_rows), *connection.sql(RELEASE_AUC).fetchall()[0])]
        )
        assert row.n_published == len(published_recs) * row.is_published
        if row.is_published:
            users, user_vectors, items, item_vectors = collect_model_factors(model)
            catalog_ids = [
                catalog_row[0]
                for catalog_row in connection.sql(
                    load_job_sql()["apply_artist_changes"]
                ).fetchall()
            ]
            is_eligible = (weight_matrix(train_rows, users, items) == 0) & np.isin(
                items, catalog_ids
            )
            assert_top_k_lists(
                published_recs,
                users,
                items,
                np.where(is_eligible, user_vectors @ item_vectors.T, -np.inf),
            )

    monkeypatch.setattr(
        release,
        "small_table",
        lambda *_: spark.sql("SELECT string(raise_error('stopped')) AS x"),
    )
    with pytest.raises(Exception, match="stopped"):
        release.retrain_and_publish(
            spark, small_dir, str(tmp_path), k=3, settings=FAST_SETTINGS
        )
    assert (
        collect_sorted_rows(VersionedStore(spark, f"{tmp_path}/serving").read("lists"))
        == published_recs
    )
