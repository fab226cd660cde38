"""Leading singular values of the binary user-item matrix, computed by block Lanczos iteration.

For the matrix A, an orthonormal Krylov basis is extended by applying A^T A to its latest block. The basis is a
DataFrame with one row per item; only its small Gram matrices are collected to the driver. A block at least as
wide as the number of requested values also finds repeated singular values.
"""

import logging
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

from earshot.functions.batches import to_binary_array, to_matrix
from earshot.functions.randomness import DEFAULT_SEED, random_vector, seeded_hash
from earshot.operators.link_blocks import LinkBlocks, Shape, gram_matrix
from earshot.session import block_limit, run_concurrently, task_count
from earshot.sources.scratch import release, scratch_scope, settled
from earshot.sources.tables import small_table

log = logging.getLogger(__name__)

# Extra columns per block beyond the number of requested values. Speeds up convergence of the smallest ones.
OVERSAMPLING = 14

# The basis is truncated to its leading Ritz vectors when it exceeds this many blocks.
MAX_KRYLOV_BLOCKS = 5

# Per-task memory budget: the maximum number of values held for each pair allowed in a training block.
VALUES_PER_PAIR = 25

# Values per partition when joining the basis to a new block, sized so that the sort does not spill.
MIN_NUMBERS_PER_JOIN = 500_000
MAX_NUMBERS_PER_JOIN = 8_000_000

# Singular values below this fraction of the largest are not reported.
MIN_REPORTED_RATIO = 1e-3

# A new direction with less than this fraction of the block's squared norm is treated as rounding error.
NOISE_FLOOR = 1e-14


def singular_values(
    links: DataFrame, k: int = 50, tolerance: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``k`` largest singular values as ``k, singular_value, energy_share``.

    ``tolerance`` is the approximate relative error. ``energy_share`` is the fraction of the squared Frobenius
    norm (the number of links) explained by the best rank-``k`` approximation.
    """
    links = settled(
        links.selectExpr("user_id", "bigint(item_id) AS item_id", "1.0d AS weight")
    )
    n_links = links.count()
    values = (
        _iterate_until_converged(links, k, tolerance, seed) if n_links else np.empty(0)
    )
    records = [
        {"k": i + 1, "singular_value": value, "energy_share": energy / n_links}
        for i, (value, energy) in enumerate(zip(values, np.cumsum(values**2)))
    ]
    return small_table(
        links.sparkSession, records, "k int, singular_value double, energy_share double"
    )


def _iterate_until_converged(
    links: DataFrame, k: int, tolerance: float, seed: int
) -> np.ndarray:
    values = np.empty(0)
    block_width = k + OVERSAMPLING
    with scratch_scope(), ExitStack() as stack:
        shape = Shape.of(
            links,
            1
            + block_limit(links.sparkSession)
            * min(block_width, VALUES_PER_PAIR)
            // block_width,
        )
        block_builders = [
            partial(LinkBlocks, links, kind, shape, reused=True)
            for kind in ("user", "item")
        ]
        by_user, by_item = run_concurrently(links.sparkSession, block_builders)
        stack.callback(by_user.release)
        stack.callback(by_item.release)
        for step, eigenvalues in enumerate(
            _iter_eigenvalue_estimates(
                by_user, by_item, shape.n_items, block_width, seed
            ),
            start=1,
        ):
            previous, values = values, np.sqrt(
                eigenvalues[eigenvalues >= MIN_REPORTED_RATIO**2 * eigenvalues[0]][:k]
            )
            log.info(
                "After step %d the smallest of %d singular values is %.6g",
                step,
                len(values),
                values[-1],
            )
            # Estimates converge from below at least as fast as 1/step^2, so the remaining error is about
            # step/2 times the latest improvement.
            if (
                len(previous) == len(values)
                and np.max(values / previous - 1) * step / 2 < tolerance
            ):
                break
    return values


def _iter_eigenvalue_estimates(
    by_user: LinkBlocks, by_item: LinkBlocks, n_items: int, block_width: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield successive eigenvalue estimates of A^T A, largest first, until the basis cannot be extended."""
    initial_vector = random_vector(
        block_width, seeded_hash("spectrum", seed, "item_id")
    )
    # Each row of ``table`` holds the basis followed by a block that is not yet orthogonalized. ``kept`` and ``fresh``
    # map these columns to the retained and new parts of the next basis; ``eigenvalues`` belong to the retained part.
    table = settled(by_item.routes().withColumn("features", initial_vector))
    kept = np.empty((block_width, 0))
    fresh = _orthogonalize_block(gram_matrix(table, block_width), 0)
    eigenvalues = np.empty(0)
    while n_block := fresh.shape[1]:
        previous_table = table
        table = _grown(table, n_items, kept, fresh, by_user, by_item)
        release(previous_table)
        n_basis = len(eigenvalues) + n_block
        gram = gram_matrix(table, n_basis + n_block)
        projected = np.pad(np.diag(eigenvalues), (0, n_block))
        projected[:, -n_block:], projected[-n_block:] = (
            gram[:n_basis, n_basis:],
            gram[n_basis:, :n_basis],
        )
        transform = _compute_orthonormal_transform(
            gram[:n_basis, :n_basis], smallest=0.5
        )
        eigenvalues, eigenvectors = np.linalg.eigh(transform.T @ projected @ transform)
        top_indices = np.argsort(-eigenvalues)[: MAX_KRYLOV_BLOCKS * block_width]
        eigenvalues = eigenvalues[top_indices]
        kept = np.pad(transform @ eigenvectors[:, top_indices], ((0, n_block), (0, 0)))
        fresh = _orthogonalize_block(gram, n_basis)
        yield eigenvalues


def _grown(
    table: DataFrame,
    n_items: int,
    kept: np.ndarray,
    fresh: np.ndarray,
    by_user: LinkBlocks,
    by_item: LinkBlocks,
) -> DataFrame:
    """Materialize the next basis, concatenated with A^T A times its newest block."""
    user_product = settled(
        by_user.sum_partners(_multiply_features(table, fresh), fresh.shape[1])
    )
    item_product = settled(by_item.sum_partners(user_product, fresh.shape[1]))
    release(user_product)
    n_values = n_items * (kept.shape[1] + 2 * fresh.shape[1])
    n_tasks = task_count(
        table.sparkSession,
        n_values,
        at_least=MIN_NUMBERS_PER_JOIN,
        at_most=MAX_NUMBERS_PER_JOIN,
    )
    basis = _multiply_features(
        table.drop("routes"), np.hstack([kept, fresh])
    ).withColumnRenamed("features", "basis")
    basis, block = (
        side.repartition(n_tasks, "item_id") for side in (basis, item_product)
    )
    # Force a sort-merge join: size estimates miss the width of packed vectors, so a broadcast is unsafe.
    joined = (
        basis.hint("merge")
        .join(block, "item_id")
        .withColumn("features", concat("basis", "features"))
    )
    extended = settled(joined.drop("basis"))
    release(item_product)
    return extended


def _orthogonalize_block(gram: np.ndarray, n_basis: int) -> np.ndarray:
    """Return coefficients over the basis and block columns that orthonormalize the block against the basis."""
    cross_gram = gram[:n_basis, n_basis:]
    block_gram = gram[n_basis:, n_basis:]
    transform = _compute_orthonormal_transform(gram[:n_basis, :n_basis], smallest=0.5)
    projection = transform @ (transform.T @ cross_gram)
    residual = np.vstack([-projection, np.eye(len(block_gram))])
    return residual @ _compute_orthonormal_transform(
        residual.T @ gram @ residual, NOISE_FLOOR * np.trace(block_gram)
    )


def _compute_orthonormal_transform(gram: np.ndarray, smallest: float) -> np.ndarray:
    """Return a transform that orthonormalizes columns, dropping directions with squared norm <= ``smallest``."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > smallest] / np.sqrt(
        eigenvalues[eigenvalues > smallest]
    )


def _multiply_features(table: DataFrame, coefficients: np.ndarray) -> DataFrame:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_binary_array(to_matrix(batch["features"]) @ coefficients)
            yield batch.drop_columns("features").append_column("features", features)

    return table.mapInArrow(
        multiply, f"{table.drop('features').schema.toDDL()}, features binary"
    )
