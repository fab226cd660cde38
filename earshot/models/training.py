"""Factor model training: seeded initialization, warm starts from a saved model, and resumable checkpointed runs."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from earshot.functions.randomness import random_vector, seeded_hash
from earshot.models.factors import DEFAULT_SETTINGS, FactorModel, TrainingSettings
from earshot.models.least_squares import ALSSolver, ALSIteration
from earshot.operators.cleaning import PAIR_COLUMNS, fingerprint
from earshot.operators.link_blocks import Shape
from earshot.session import block_limit, link_cost_factor
from earshot.sources.scratch import release, settled
from earshot.sources.store import VersionedStore

log = logging.getLogger(__name__)

VECTOR_SCHEMA = "kind string, id long, n_pairs long, features array<float>"


class Trainer:
    """Prepares cleaned interactions once for reuse across fits, summing the weights of each pair.

    Data size, skew and core count affect only how pairs are partitioned, never the model. The same holds for
    ``rank``, the highest rank to be fitted: a lower value allows larger blocks and therefore smaller shuffles.
    Set ``summed`` for the output of ``prepare_training_pairs`` to skip the aggregation and its shuffle.
    """

    def __init__(self, rows: DataFrame, rank: int | None = None, summed: bool = False):
        if not summed:
            rows = rows.groupBy(*PAIR_COLUMNS).agg(
                F.sum("weight").alias("weight"), count("*").alias("n")
            )
        self._stored = settled(
            rows.select(*PAIR_COLUMNS, "weight", "n"), is_sorted=summed
        )
        self.pairs = self._stored.drop("n")
        shape = Shape.of(
            self.pairs, block_limit(rows.sparkSession, rank), link_cost_factor(rank)
        )
        if shape.n_unusable:
            raise ValueError(
                "Training needs both ids and a positive, finite weight in every row; see clean_rows"
            )
        self.n_users = shape.n_users
        self.n_items = shape.n_items
        self._alternation = ALSSolver(self.pairs, shape)

    def rows_per_user(self) -> DataFrame:
        """Return each user's interaction count before aggregation by pair, as ``user_id, n_rows``."""
        return self._stored.groupBy("user_id").agg(F.sum("n").alias("n_rows"))

    def start(self, settings: TrainingSettings) -> DataFrame:
        """Return random initial user vectors that depend only on the seed and the user id."""
        return self._alternation.users().withColumn(
            "features", _initial_vector(settings, col("user_id"))
        )

    def iterate(
        self,
        users: DataFrame,
        settings: TrainingSettings,
        n_iterations: int,
        with_losses: bool = True,
    ) -> Iterator[ALSIteration]:
        """Run ALS from the given user vectors, using zeros for missing users. The loss never increases."""
        return self._alternation.iterate(users, settings, n_iterations, with_losses)

    def fit(self, settings: TrainingSettings = DEFAULT_SETTINGS) -> FactorModel:
        """Train from a seeded initialization. The same data and settings give the same model, up to rounding."""
        (model,) = self.fit_stages(settings, [settings.max_iter])
        return model

    def fit_once(self, settings: TrainingSettings = DEFAULT_SETTINGS) -> FactorModel:
        """Run ``fit``, then release the tables needed only for further fits. ``pairs`` remains readable."""
        model = self.fit(settings)
        self.release(keep_pairs=True)
        return model

    def fit_stages(
        self, settings: TrainingSettings, iterations: Sequence[int]
    ) -> Iterator[FactorModel]:
        """Yield the model ``fit`` would return for each of the ascending ``iterations``, from a single run.

        Each model is valid only until the next one is requested.
        """
        stage_settings = {n: replace(settings, max_iter=n) for n in iterations}
        if not self.n_users:
            empty_vectors = self.pairs.sparkSession.createDataFrame(
                [], VECTOR_SCHEMA
            ).limit(0)
            yield from (
                FactorModel(empty_vectors, stage) for stage in stage_settings.values()
            )
            return
        initializer = partial(_initial_vector, settings)
        als_iterations = self._alternation.iterate(
            self.start(settings),
            settings,
            max(stage_settings),
            scored=False,
            formula=initializer,
        )
        for n, iteration in enumerate(als_iterations, start=1):
            if n in stage_settings:
                yield replace(iteration.model, settings=stage_settings[n])

    def release(self, keep_pairs: bool = False) -> None:
        """Release the trainer's intermediate tables. Fully trained models remain readable."""
        self._alternation.release()
        if not keep_pairs:
            release(self._stored)


def fit(
    rows: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS, summed: bool = False
) -> FactorModel:
    """Train one model on cleaned interactions or ``summed`` pairs, then release everything but its vectors."""
    trainer = Trainer(rows, settings.factor_rank, summed)
    model = trainer.fit(settings)
    trainer.release()
    return model


def train_with_checkpoints(
    rows: DataFrame, path: str, settings: TrainingSettings
) -> DataFrame:
    """Train, checkpointing each iteration as a version at ``path``, and return the per-iteration losses.

    A run with the same data and settings resumes from the last checkpoint, even if ``max_iter`` has been
    increased. Any other run starts from scratch.
    """
    trainer = Trainer(rows, settings.factor_rank)
    store = VersionedStore(rows.sparkSession, path)
    run_key = {**asdict(settings), "max_iter": None, "data": fingerprint(trainer.pairs)}
    n_completed = (
        store.info["settings"]["max_iter"] if store.info.get("run") == run_key else 0
    )
    if n_completed < settings.max_iter:
        users = (
            FactorModel.from_store(store).users
            if n_completed
            else trainer.start(settings)
        )
        iterations = trainer.iterate(users, settings, settings.max_iter - n_completed)
        for iteration_number, iteration in enumerate(iterations, start=n_completed + 1):
            losses = iteration.losses(trainer.pairs).select(
                lit(iteration_number).alias("iteration"), "*"
            )
            if iteration_number > 1:
                losses = store.read("losses").union(losses).coalesce(1)
            store.commit(
                replace={"vectors": iteration.model.vectors, "losses": losses},
                info={
                    "run": run_key,
                    "settings": {**asdict(settings), "max_iter": iteration_number},
                },
            )
            log.info("Saved iteration %d of %d", iteration_number, settings.max_iter)
    trainer.release()
    return store.read("losses").filter(col("iteration") <= settings.max_iter)


def refresh_model(rows: DataFrame, path: str, n_iterations: int = 2) -> FactorModel:
    """Warm-start from the model at ``path``, train on ``rows`` for at least one iteration, and save a new version.

    Idempotent: if the latest version was produced from the same rows and iteration count, it is returned unchanged.
    """
    store = VersionedStore(rows.sparkSession, path)
    model = FactorModel.from_store(store)
    trainer = Trainer(rows, model.settings.factor_rank)
    run_key = {"refreshed_by": n_iterations, "data": fingerprint(trainer.pairs)}
    if store.info.get("run") != run_key:
        *_, last_iteration = trainer.iterate(
            model.users, model.settings, n_iterations, with_losses=False
        )
        model = last_iteration.model.save(path, run_key)
    trainer.release()
    return model


def _initial_vector(settings: TrainingSettings, user: Column) -> Column:
    return random_vector(
        settings.factor_rank, seeded_hash("start", settings.seed, user.cast("long"))
    )
