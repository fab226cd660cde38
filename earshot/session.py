"""Session configuration, task sizing and concurrent execution of independent Spark jobs."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_LIMIT_SETTING = "spark.earshot.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

BLOCK_LIMIT_SETTING = "spark.earshot.maxBlockPairs"
DEFAULT_BLOCK_LIMIT = 5_000_000

# Per-pair memory budget assumed by the block limit, and worst-case per-pair overhead excluding the neighbor's vector.
BYTES_PER_PAIR, BYTES_BESIDE_VECTOR = 200, 24

# Size of a compressed pair whose neighbor is already in the block.
BYTES_PER_LINK = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs run more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # They also accumulate shuffle files that are only cleaned up after a garbage collection.
    "spark.cleaner.periodicGC.interval": "5min",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Configure resources via ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("earshot").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task. Larger groups are split."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def block_limit(spark: SparkSession, rank: int | None = None) -> int:
    """Return the approximate maximum number of pairs per training block.

    Smaller blocks use less memory but replicate each vector to more blocks. The configured limit assumes
    high-rank vectors, so it is scaled up when a low ``rank`` fits more pairs in the same memory.
    """
    limit = int(spark.conf.get(BLOCK_LIMIT_SETTING, str(DEFAULT_BLOCK_LIMIT)))
    return (
        max(limit, limit * BYTES_PER_PAIR // (4 * rank + BYTES_BESIDE_VECTOR))
        if rank
        else limit
    )


def link_cost_factor(rank: int | None) -> float:
    """Return the relative cost, against ``block_limit``, of a pair whose neighbor is already in the block."""
    return (
        BYTES_PER_LINK / min(4 * rank + BYTES_BESIDE_VECTOR, BYTES_PER_PAIR)
        if rank
        else 1.0
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int, *, at_least: int, at_most: int) -> int:
    """Return the number of tasks for ``n_rows`` of compute-heavy work.

    Targets a multiple of the core count, with roughly ``at_least`` to ``at_most`` rows per task.
    Spark sizes tasks by bytes, which leaves cores idle when a small input is expensive to process.
    """
    cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = cores * math.ceil(n_rows / (cores * at_most))
    return max(1, min(full_wave_tasks, math.ceil(n_rows / at_least)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent actions in a thread pool to improve cluster utilization.

    Results are returned in the order of ``actions``. After a failure, pending actions are cancelled.
    """
    actions = list(actions)
    if len(actions) <= 1 or max_workers <= 1:
        return [action() for action in actions]
    wrapped_actions = [
        partial(copy_context().run, inheritable_thread_target(spark)(action))
        for action in actions
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))
