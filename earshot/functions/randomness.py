"""Deterministic pseudorandom functions of a seed and a row's values.

Unlike ``rand()``, their results do not depend on partitioning, row order or task retries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42

# Each round swaps a position with probability 1/2, so about one in 2**24 is never swapped.
SHUFFLE_ROUNDS = 24

# The Poisson probability mass beyond this many standard deviations from the mean is below double precision.
POISSON_DEVIATIONS = 10

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def seeded_hash(salt: str, seed: int, *columns: Column | str) -> Column:
    """Hash columns to a uniform signed 64-bit integer. Different salts give independent hashes for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *columns)


def shuffled_position(position: Column, size: int, key: Column) -> Column:
    """Map ``position`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). It evaluates a single position without
    materializing the permutation, so the cost of sampling without replacement depends only on the sample size.
    """

    def swap_or_not(positions: pa.Array, keys: pa.Array) -> pa.Array:
        current = positions.to_numpy().astype(np.uint64)
        state = keys.to_numpy().astype(np.uint64)
        for _ in range(SHUFFLE_ROUNDS):
            state = _splitmix64(state)
            partner = ((state >> 2) + size - current) % size
            current = np.where(
                _splitmix64(state ^ (np.maximum(current, partner) + 1)) >> 63,
                partner,
                current,
            )
        return pa.array(current.astype(np.int64))

    # Use an Arrow UDF because a SQL lambda would be interpreted, which is many times slower.
    return arrow_udf(swap_or_not, "long")(position, key)


def random_vector(dim: int, key: Column) -> Column:
    """Generate a float array of independent uniform values with an expected squared norm of 1."""
    scale = (3 / dim) ** 0.5 / 2**63
    indices = sequence(lit(1), lit(dim))
    return transform(
        indices, lambda index: (xxhash64(key, index) * scale).cast("float")
    )


def hash_to_blocks(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    """Hash-partition ids into blocks inside a task. Blocks stay balanced regardless of patterns in the ids."""
    return (_splitmix64(ids.astype(np.uint64)) % n_blocks).astype(np.int32)


def sample_poisson(keys: np.ndarray, mean: int, n_draws: int) -> np.ndarray:
    """Draw a row of independent Poisson samples for each hash in ``keys``, using inverse transform sampling."""
    half_width = POISSON_DEVIATIONS * (math.isqrt(mean) + 2)
    support = np.arange(max(0, mean - half_width), mean + half_width)
    log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    uniforms = (
        _splitmix64(
            keys.astype(np.uint64)[:, None]
            ^ _splitmix64(np.arange(n_draws, dtype=np.uint64))
        )
        >> 11
    ) / 2**53
    return support[np.searchsorted(cum_weights, uniforms * cum_weights[-1])]


def set_digest(*columns: Column | str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit fingerprint."""
    halves = [
        bit_xor(seeded_hash(half, 0, *columns)).alias(half) for half in ("high", "low")
    ]
    return struct(*halves)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    increment, multiplier_1, multiplier_2 = SPLITMIX
    state = state + increment
    state = (state ^ (state >> 30)) * multiplier_1
    state = (state ^ (state >> 27)) * multiplier_2
    return state ^ (state >> 31)
