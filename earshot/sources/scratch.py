"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result out cuts its lineage, survives the loss of any executor, and tells the planner its true
size. Everything here goes to freshly named folders, and only those are ever removed.
"""

import atexit
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from earshot.sources.files import ManagedFolder

log = logging.getLogger(__name__)

# Scratch tables are mostly ids and floats, which gain nothing from dictionary encoding. Nothing reads _SUCCESS markers.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
COMPACT_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# The Parquet v2 writer delta-encodes integers, which compresses sorted ids well.
SORTED_OPTIONS = {**COMPACT_OPTIONS, "parquet.writer.version": "v2"}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.RLock()
_active_blocks: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_roots: dict[str, ManagedFolder] = {}
_tables: WeakKeyDictionary[DataFrame, list[ManagedFolder]] = WeakKeyDictionary()
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    with _lock:
        if (
            checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
            or context.getCheckpointDir()
        ):
            return checkpoint_dir
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
        return context.getCheckpointDir()


def output_folder(
    spark: SparkSession, label: str, output_path: str | None = None
) -> str:
    """Return ``output_path`` if given, otherwise a new persistent output path under the shared directory."""
    path = (
        output_path
        or f"{shared_folder(spark).rstrip('/')}/earshot-output/{label}-{uuid.uuid4().hex}"
    )
    log.info("Keeping %s in %s", label, path)
    return path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new temporary path that is deleted when the enclosing ``scratch_scope`` or the process exits."""
    return _create_scratch_folder(spark, label).path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back using ``spark`` (by default the DataFrame's session).

    An already materialized DataFrame is returned unchanged. ``options`` are passed to the Parquet writer.
    """
    if rows in _tables:
        return rows
    spark = spark or rows.sparkSession
    folder = _create_scratch_folder(spark, "table")
    rows.write.options(**WRITE_OPTIONS, **options).parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _tables[table] = [folder]
    return table


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context finishes, since retries no longer need them."""
    # Contexts may overlap across threads, so previous values are stacked and the last to exit restores the original.
    with _lock:
        previous_values = _active_blocks.setdefault(spark, [])
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(SHUFFLE_CLEANUP, previous_values.pop())


def settled(rows: DataFrame, is_sorted: bool = False) -> DataFrame:
    """Materialize a numeric table with zstd compression and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, **(SORTED_OPTIONS if is_sorted else COMPACT_OPTIONS))


def register_scratch_view(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Mark ``rows`` as materialized and transfer ownership of the scratch directories of ``tables`` to it.

    ``rows`` must only select from ``tables``, which must already be materialized.
    """
    _tables[rows] = [folder for table in tables for folder in _tables.pop(table)]
    return rows


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        for folder in _tables.pop(table, []):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, to limit disk usage in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    shared_dir = shared_folder(spark)
    with _lock:
        if shared_dir not in _roots:
            _roots[shared_dir] = ManagedFolder(spark, shared_dir, "earshot-scratch")
    folder = ManagedFolder(spark, _roots[shared_dir].path, label)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@atexit.register
def _cleanup_scratch_roots() -> None:
    for root in _roots.values():
        # The JVM may shut down before the Python interpreter does.
        with suppress(Py4JError, OSError):
            root.remove()
