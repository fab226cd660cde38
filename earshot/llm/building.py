"""Corpus build that checkpoints every stage's output for auditing and for resuming after a failure."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.cleaning import fingerprint
from earshot.sources.scratch import freeing_shuffles, scratch_scope
from earshot.sources.store import VersionedStore
from earshot.sources.tables import Tables

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUTS = ("documents", "labels", "benchmark")


def build_corpus(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> VersionedStore:
    """Run named stages on the ``documents`` table in ``data_dir``, storing each result by name under ``output``.

    The store's ``info["n_rows"]`` records the output row count of each completed stage, in order. A completed
    stage is skipped if the input tables and the stage names up to and including it are unchanged, so rename
    a stage whenever its settings change. Scratch space is released after each stage.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Every stage needs a name of its own")
    tables = Tables(spark, data_dir)
    store = VersionedStore(spark, output)
    fingerprints = {name: fingerprint(tables.read(name)) for name in INPUTS}
    docs, row_counts = tables.read("documents"), {}
    for name, stage in stages:
        completed = (
            store.info["n_rows"] if store.info.get("inputs") == fingerprints else {}
        )
        if list(completed)[: len(row_counts) + 1] == [*row_counts, name]:
            row_counts[name] = completed[name]
        else:
            with scratch_scope(), freeing_shuffles(spark):
                store.commit(
                    replace={name: stage(spark, docs, data_dir)},
                    info={"inputs": fingerprints, "n_rows": row_counts},
                )
            row_counts[name] = store.read(name).count()
            store.commit(info={"n_rows": row_counts})
        docs = store.read(name)
        log.info("%s left %d rows", name, row_counts[name])
    return store
