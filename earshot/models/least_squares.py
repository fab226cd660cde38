"""Least-squares solver for one side of the factor model (users or items) with the other side held fixed.

ALS training alternates this step between sides. Fold-in of new users, warm starts and streaming updates use it directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from earshot.functions.batches import to_list_array
from earshot.functions.vectors import squared_norm
from earshot.models.factors import FactorModel, TrainingSettings, to_member_vectors
from earshot.operators.link_blocks import (
    Columns,
    ColumnTransform,
    LinkBlocks,
    Reduction,
    Shape,
    gram_matrix,
)
from earshot.operators.skew import lookup_join
from earshot.session import run_concurrently
from earshot.sources.scratch import release, settled

SOLUTION_SCHEMA = "n_pairs long, features array<float>"
SCORED_SCHEMA = f"{SOLUTION_SCHEMA}, own_score double, swap double"

# Pairs above this confidence-to-regularization ratio are summed separately, or rounding would erase the regularization.
EXTREME_RATIO = 1e9


def solve(
    blocks: LinkBlocks,
    partners: DataFrame,
    gram: np.ndarray,
    settings: TrainingSettings,
    scored: bool = False,
    formula: ColumnTransform | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """Minimize the loss for every id in ``blocks`` and return the materialized solutions and their Gram matrix.

    ``gram`` must cover the entire fixed side, while ``partners`` only needs the vectors that the blocks reference.
    Each solution has an id, ``n_pairs`` and ``features``. With ``scored``, it also has ``own_score``, the mean score
    of its pairs, and ``swap``, the loss correction for its observed pairs (null for hot keys).
    ``formula`` is passed through to ``reduce``.
    """
    # Updated by the tasks that write the solutions. Spark applies each such task's update once, even on retry.
    own_gram = partners.sparkSession.sparkContext.accumulator(0.0)
    from_pairs = partial(
        _solution_columns_from_pairs,
        gram,
        np.linalg.eigh(gram),
        settings,
        own_gram,
        scored,
    )
    from_sums = partial(_solution_columns_from_sums, gram, settings, own_gram, scored)
    schema = SCORED_SCHEMA if scored else SOLUTION_SCHEMA
    reduction = Reduction(
        from_pairs, schema, partial(_normal_equations, settings), from_sums
    )
    solved = settled(blocks.reduce(partners, settings.factor_rank, reduction, formula))
    solved_gram, own_gram.value = np.zeros_like(gram) + own_gram.value, 0.0
    return solved, solved_gram


def invert_systems(
    blocks: LinkBlocks, partners: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return each id's flattened ``inverse``, which maps the confidence-weighted sum of its partners to its vector."""
    from_sums = partial(
        _inverse_columns_from_sums,
        gram_matrix(partners, settings.factor_rank),
        settings,
    )
    reduction = Reduction.of_sums(
        partial(_normal_equations, settings), from_sums, "inverse array<double>"
    )
    return blocks.reduce(partners, settings.factor_rank, reduction).drop("routes")


def masked_inverses(
    gram: np.ndarray,
    settings: TrainingSettings,
    vectors: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the matrices of ``invert_systems`` within a task, using only partners with a positive weight."""
    sums = _normal_equations(settings, vectors, np.maximum(weights, 0))
    sums[:, 0] = (weights > 0).sum(axis=1)
    return _invert_from_sums(gram, settings, sums)


def fold_in(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Compute vectors for the users in ``pairs`` with the item factors held fixed. Unknown items are ignored.

    Columns: ``user_id, n_items, weight, features, own_score``.
    """
    known_pairs = settled(lookup_join(pairs, model.items, "item_id", "semi"))
    gram = model.gram("item")
    solved, _ = solve(
        LinkBlocks(known_pairs, "user"), model.items, gram, model.settings, scored=True
    )
    totals = known_pairs.groupBy("user_id").agg(F.sum("weight").alias("weight"))
    return solved.join(totals, "user_id", "left").selectExpr(
        "user_id", "n_pairs AS n_items", "weight", "features", "own_score"
    )


@dataclass(frozen=True)
class ALSIteration:
    """Result of one iteration (items, then users): the model, its sum of squared scores and the user solutions."""

    model: FactorModel
    squared_scores: float
    solved_users: DataFrame

    def losses(self, pairs: DataFrame) -> DataFrame:
        """Return one row with ``n_pairs``, ``fit_loss`` over all user-item combinations, ``penalty`` and ``loss``."""
        settings = self.model.settings
        score = col("score")
        # ``squared_scores`` treats all pairs as unobserved; for observed pairs, substitute the weighted squared error.
        correction = (1 + lit(float(settings.alpha)) * col("weight")) * (
            1 - score
        ) ** 2 - score**2
        penalty = self.model.vectors.agg(
            F.sum(col("n_pairs") * squared_norm("features"))
        ).scalar()
        corrections = self.solved_users.select("n_pairs", "swap")
        hot_users = self.solved_users.filter("swap IS NULL").select("user_id")
        if not hot_users.isEmpty():
            scored = self.model.transform(
                pairs.join(broadcast(hot_users), "user_id", "semi")
            )
            corrections = corrections.union(scored.select(lit(0), correction))
        totals = corrections.agg(
            F.sum("n_pairs").alias("n_pairs"), F.sum("swap").alias("fit_loss")
        )
        loss_columns = {
            "fit_loss": col("fit_loss") + self.squared_scores,
            "penalty": settings.reg_param * penalty,
        }
        return (
            totals.withColumns(loss_columns)
            .fillna(0)
            .selectExpr("*", "fit_loss + penalty AS loss")
        )


class ALSSolver:
    """Partitions materialized pairs into item and user blocks once, for reuse across ALS iterations."""

    def __init__(self, pairs: DataFrame, shape: Shape):
        block_builders = [
            partial(LinkBlocks, pairs, kind, shape, reused=True)
            for kind in ("item", "user")
        ]
        self._by_item, self._by_user = run_concurrently(
            pairs.sparkSession, block_builders
        )

    def users(self) -> DataFrame:
        """Return ``user_id, routes`` for every user, ready for vector initialization."""
        return self._by_user.routes()

    def iterate(
        self,
        users: DataFrame,
        settings: TrainingSettings,
        n_iterations: int,
        scored: bool,
        formula: ColumnTransform | None = None,
    ) -> Iterator[ALSIteration]:
        """Run ALS from the given user vectors. Each yielded iteration is valid until the next one is requested.

        Losses are only available with ``scored``. Initial vectors generated entirely by ``formula`` skip the shuffle.
        """
        to_release = []
        user_gram = gram_matrix(users, settings.factor_rank)
        if "routes" not in users.columns:
            users = self.users().join(
                users.select("user_id", "features").hint("merge"), "user_id"
            )
        for _ in range(n_iterations):
            items, item_gram = solve(
                self._by_item, users, user_gram, settings, False, formula
            )
            formula = None
            release(*to_release)
            users, user_gram = solve(self._by_user, items, item_gram, settings, scored)
            to_release = [items, users]
            vectors = to_member_vectors(users, "user").union(
                to_member_vectors(items, "item")
            )
            yield ALSIteration(
                FactorModel(vectors, settings),
                float((user_gram * item_gram).sum()),
                users,
            )

    def release(self) -> None:
        """Release the item and user blocks. The last iteration of each run remains readable."""
        self._by_item.release()
        self._by_user.release()


def _normal_equations(
    settings: TrainingSettings, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the terms that observed pairs add to the normal equations. Any extreme pairs are summed separately."""
    extra_confidence = settings.alpha * weights
    is_extreme = extra_confidence > EXTREME_RATIO * settings.reg_param
    sums = [
        np.full(len(vectors), weights.shape[1]),
        np.ones(weights.shape[1]) @ vectors,
    ]
    for confidence in (
        (extra_confidence * ~is_extreme, extra_confidence * is_extreme)
        if is_extreme.any()
        else (extra_confidence,)
    ):
        weighted = vectors * confidence[:, :, None]
        outer = weighted.transpose(0, 2, 1) @ vectors
        sums += [np.ones(weights.shape[1]) @ weighted, outer.reshape(len(vectors), -1)]
    return np.column_stack(sums)


def _build_systems(
    gram: np.ndarray, settings: TrainingSettings, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left- and right-hand sides of each id's normal equations, and the basis they are expressed in.

    In their own eigenbasis, extreme pairs only add to the diagonal, so the other directions lose no precision.
    """
    rank = len(gram)
    offsets = np.cumsum([1, rank, rank, rank**2, rank])
    n_pairs, unweighted, weighted, outer, extreme_weighted, extreme_outer = np.split(
        sums, offsets, axis=1
    )
    lhs = (
        gram
        + outer.reshape(-1, rank, rank)
        + settings.reg_param * n_pairs[:, :, None] * np.eye(rank)
    )
    rhs = (unweighted + weighted)[:, :, None]
    if not extreme_outer.size:
        return lhs, rhs, np.eye(rank)
    eigenvalues, basis = np.linalg.eigh(extreme_outer.reshape(-1, rank, rank))
    is_significant = (
        eigenvalues > 8 * rank * np.finfo(float).eps * eigenvalues[:, -1:]
    )[:, :, None]
    lhs = basis.mT @ lhs @ basis + is_significant * eigenvalues[:, :, None] * np.eye(
        rank
    )
    return (
        lhs,
        basis.mT @ rhs + is_significant * (basis.mT @ extreme_weighted[:, :, None]),
        basis,
    )


def _solve_from_sums(
    gram: np.ndarray, settings: TrainingSettings, sums: np.ndarray
) -> np.ndarray:
    lhs, rhs, basis = _build_systems(gram, settings, sums)
    return (basis @ np.linalg.solve(lhs, rhs))[:, :, 0]


def _solve_from_pairs(
    gram: np.ndarray,
    eigen: tuple,
    settings: TrainingSettings,
    vectors: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve for a batch of ids with the same degree. ``eigen`` is the eigendecomposition of ``gram``.

    With fewer pairs than factors, the Woodbury identity gives the same solution from one equation per pair.
    """
    (_, degree, rank), extra_confidence = (
        vectors.shape,
        settings.alpha * weights[:, :, None],
    )
    if extra_confidence.max() > EXTREME_RATIO * settings.reg_param:
        return _solve_from_sums(
            gram, settings, _normal_equations(settings, vectors, weights)
        )
    if degree >= rank:
        lhs = (vectors * extra_confidence).mT @ vectors
        lhs += gram + settings.reg_param * degree * np.eye(rank)
        return np.linalg.solve(lhs, vectors.mT @ (1 + extra_confidence))[:, :, 0]
    eigenvalues, eigenvectors = eigen
    whitening = eigenvectors / np.sqrt(
        np.maximum(eigenvalues, 0) + settings.reg_param * degree
    )
    whitened = vectors @ whitening
    lhs = (whitened * extra_confidence) @ whitened.mT
    lhs += np.eye(degree)
    return (np.linalg.solve(lhs, 1 + extra_confidence).mT @ whitened @ whitening.T)[
        :, 0
    ]


def _solution_columns_from_pairs(
    gram: np.ndarray,
    eigen: tuple,
    settings: TrainingSettings,
    own_gram: Accumulator,
    scored: bool,
    vectors: np.ndarray,
    weights: np.ndarray,
    _partners: np.ndarray,
) -> Columns:
    features = _round_and_accumulate_gram(
        _solve_from_pairs(gram, eigen, settings, vectors, weights), own_gram
    )
    columns = {
        "n_pairs": np.full(len(weights), weights.shape[1]),
        "features": to_list_array(features),
    }
    if scored:
        scores = (vectors @ features[:, :, None])[:, :, 0]
        columns["own_score"] = scores.mean(axis=1)
        columns["swap"] = (
            (1 + settings.alpha * weights) * (1 - scores) ** 2 - scores**2
        ).sum(axis=1)
    return columns


def _solution_columns_from_sums(
    gram: np.ndarray,
    settings: TrainingSettings,
    own_gram: Accumulator,
    scored: bool,
    sums: np.ndarray,
) -> Columns:
    features = _round_and_accumulate_gram(
        _solve_from_sums(gram, settings, sums), own_gram
    )
    n_pairs = sums[:, 0]
    unweighted = sums[:, 1 : 1 + len(gram)]
    columns = {"n_pairs": n_pairs.astype(np.int64), "features": to_list_array(features)}
    if scored:
        columns["own_score"] = (features * unweighted).sum(axis=1) / n_pairs
        columns["swap"] = pa.nulls(len(sums), pa.float64())
    return columns


def _round_and_accumulate_gram(
    solutions: np.ndarray, own_gram: Accumulator
) -> np.ndarray:
    """Round solutions to their float32 storage type and add the Gram matrix of the rounded values to ``own_gram``."""
    features = solutions.astype(np.float32)
    rounded = features.astype(np.float64)
    own_gram.add(rounded.T @ rounded)
    return features


def _invert_from_sums(
    gram: np.ndarray, settings: TrainingSettings, sums: np.ndarray
) -> np.ndarray:
    lhs, _, basis = _build_systems(gram, settings, sums)
    return basis @ np.linalg.inv(lhs) @ basis.mT


def _inverse_columns_from_sums(
    gram: np.ndarray, settings: TrainingSettings, sums: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "inverse": to_list_array(
            _invert_from_sums(gram, settings, sums).reshape(len(sums), gram.size)
        )
    }
