"""Recurring release job: retrain, compare with the live model, and publish the better model's recommendations."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from earshot.functions.clock import MICROS_PER_HOUR, micros_between
from earshot.models.factors import DEFAULT_SETTINGS, FactorModel, TrainingSettings
from earshot.models.serving import recommend_unseen_items
from earshot.models.training import Trainer, fit
from earshot.operators.candidates import (
    drop_cold,
    get_known_members,
    union_pairs_with_flags,
)
from earshot.operators.catalog import (
    catalog_as_changes,
    latest_changes,
    surviving_items,
)
from earshot.operators.cleaning import PAIR_COLUMNS, clean_links, clean_rows, drop_nulls
from earshot.operators.metrics import mean_auc, compute_auc_counts
from earshot.session import run_concurrently
from earshot.sources.scratch import materialize, output_folder
from earshot.sources.store import VersionedStore
from earshot.sources.tables import Tables, to_artist_columns, small_table

DECISION_SCHEMA = "model string, n_train_pairs long, n_users long, num_pairs long, mean_auc double, is_published boolean"


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_hours: int = 168,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Retrain with new plays, and promote the candidate only if it beats the live model's mean AUC on the holdout.

    ``model`` is the path to the live model. If it is omitted, ``output/live`` is used, and is trained on the
    snapshot if it does not exist yet. The candidate, saved to ``output/candidate``, is trained on the snapshot
    plus the plays before the last ``held_out_hours``. Both models are evaluated with the pairs first played in
    the holdout window as positives and the requested but never played pairs as negatives.

    A single atomic commit to ``output/serving`` then writes the better model's ``vectors``, its recommendations
    of unplayed artists from the updated catalog (``lists``), and the ``decision``.
    """
    tables = Tables(spark, data_dir)
    path = output_folder(spark, "release", output)
    snapshot = clean_rows(tables.counts())
    age_micros = micros_between(
        "received_at", tables.plays().agg(F.max("received_at")).scalar()
    )
    is_held_out = (age_micros < held_out_hours * MICROS_PER_HOUR).alias("is_held_out")
    plays = materialize(
        drop_nulls(tables.plays(), *PAIR_COLUMNS)
        .select("play_id", *PAIR_COLUMNS, is_held_out)
        .distinct()
    )
    trainer = Trainer(
        snapshot.union(plays.filter("NOT is_held_out").select(*PAIR_COLUMNS, lit(1)))
    )

    def load_or_fit_live_model() -> FactorModel:
        store = VersionedStore(spark, model or f"{path}/live")
        if model or "vectors" in store:
            return FactorModel.from_store(store)
        return fit(snapshot, settings).save(store.path)

    def build_test_pairs() -> DataFrame:
        sources = {
            "is_trained": trainer.pairs,
            "is_positive": plays.filter("is_held_out"),
            "asked": tables.requests(),
        }
        unseen_pairs = (
            union_pairs_with_flags(**sources)
            .filter("NOT is_trained")
            .select(*PAIR_COLUMNS, "is_positive")
        )
        return materialize(drop_cold(unseen_pairs, get_known_members(tables.counts())))

    actions = [
        load_or_fit_live_model,
        lambda: trainer.fit_once(settings).save(f"{path}/candidate"),
        build_test_pairs,
    ]
    live, candidate, pairs = run_concurrently(spark, actions)
    live_metrics, candidate_metrics = run_concurrently(
        spark, [partial(_evaluate_model, m, pairs) for m in (live, candidate)]
    )
    should_promote = (
        None not in (live_metrics["mean_auc"], candidate_metrics["mean_auc"])
        and candidate_metrics["mean_auc"] > live_metrics["mean_auc"]
    )
    best_model, seen_pairs = (
        (candidate, trainer.pairs)
        if should_promote
        else (live, materialize(clean_links(tables.counts())))
    )
    decision = [
        {"model": "live", **live_metrics, "is_published": not should_promote},
        {"model": "candidate", **candidate_metrics, "is_published": should_promote},
    ]

    serving_store = VersionedStore(spark, f"{path}/serving")
    output_tables = {
        "vectors": best_model.vectors,
        "lists": to_artist_columns(
            recommend_unseen_items(
                _filter_to_catalog_items(best_model, tables), seen_pairs, k
            )
        ),
        "decision": small_table(spark, decision, DECISION_SCHEMA),
    }
    serving_store.commit(
        replace=output_tables, info={"settings": asdict(best_model.settings)}
    )
    n_published = when(
        col("is_published"), serving_store.read("lists").count()
    ).otherwise(0)
    return serving_store.read("decision").withColumn(
        "n_published", n_published.cast("long")
    )


def _evaluate_model(model: FactorModel, pairs: DataFrame) -> dict:
    auc = mean_auc(
        compute_auc_counts(model.transform(pairs), sized_by=pairs), ["strict"]
    ).first()
    return {
        **auc.asDict(),
        "n_train_pairs": model.users.agg(F.sum("n_pairs")).first()[0] or 0,
    }


def _filter_to_catalog_items(model: FactorModel, tables: Tables) -> FactorModel:
    """Return the model restricted to the items that are in the catalog after its changes are applied."""
    changes = catalog_as_changes(tables.catalog()).unionByName(tables.catalog_changes())
    catalog_ids = surviving_items(latest_changes(changes)).selectExpr("item_id AS id")
    item_vectors = materialize(
        model.vectors.filter("kind = 'item'").join(catalog_ids, "id", "semi")
    )
    return replace(
        model, vectors=model.vectors.filter("kind = 'user'").unionByName(item_vectors)
    )
