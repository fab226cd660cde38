"""Tests that corpus builds resume after a failure and rerun stages when inputs or stages change."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earshot.llm.building import INPUTS, build_corpus


@pytest.fixture
def build(spark, tmp_path):
    """Return a function that runs one stage per id to drop and returns the store and the executed stages' ids."""
    for name in INPUTS:
        pq.write_table(pa.table({"doc_id": range(5)}), tmp_path / f"{name}.parquet")

    def run(*ids, fail_on=None):
        executed = []

        def make_drop_stage(doc_id):
            def stage(spark, docs, data_dir):
                if doc_id == fail_on:
                    raise RuntimeError("stopped")
                executed.append(doc_id)
                return docs.filter(docs.doc_id != doc_id)

            return f"without_{doc_id}", stage

        return (
            build_corpus(
                spark,
                list(map(make_drop_stage, ids)),
                str(tmp_path),
                str(tmp_path / "out"),
            ),
            executed,
        )

    return run


def test_resumed_build_skips_completed_stages(build):
    with pytest.raises(RuntimeError, match="stopped"):
        build(0, 1, 2, fail_on=1)
    store, executed = build(0, 1, 2)
    assert executed == [1, 2]
    assert store.info["n_rows"] == {"without_0": 4, "without_1": 3, "without_2": 2}
    assert build(0, 1, 2)[1] == []


def test_stage_or_input_change_reruns_downstream_stages(build, tmp_path):
    build(0, 1, 2)
    store, executed = build(0, 3, 2)
    assert (executed, sorted(store.read("without_2").collect())) == (
        [3, 2],
        [(1,), (4,)],
    )
    pq.write_table(pa.table({"doc_id": range(6)}), tmp_path / "benchmark.parquet")
    assert build(0, 3, 2)[1] == [0, 3, 2]


def test_rejects_duplicate_stage_names(build):
    with pytest.raises(ValueError, match="name of its own"):
        build(0, 0)
