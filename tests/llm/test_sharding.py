"""Tests that shards are balanced, have contiguous slots and preserve source proportions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from earshot.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import collect_row_counts, table
from tests.support import SPLIT_SMALL_GROUPS

SIZES = {"web": 1_000, "books": 403, None: 160, "code": 37, "one": 1}
ROWS = [
    (1_000 * source_index + n, source)
    for source_index, source in enumerate(SIZES)
    for n in range(SIZES[source])
]
ROWS[:300] = [(7, "web")] * 200 + [(None, "web")] * 100


def test_each_shard_and_its_first_half_preserve_source_proportions(
    spark, configure, tmp_path
):
    configure(SPLIT_SMALL_GROUPS)
    sharded_df = assign_shards(table(spark, ROWS, "doc_id source"), 7)
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        for shard in range(7)
    ]
    assert Counter(
        (row["doc_id"], row["source"]) for shard in shards for row in shard
    ) == Counter(ROWS)
    assert max(map(len, shards)) - min(map(len, shards)) == 1
    for shard in shards:
        assert [row["slot"] for row in shard] == list(range(len(shard)))
        assert {(row["rank"], row["a.b"]) for row in shard} == {("extra", "extra")}
        for subset in (shard, shard[: len(shard) // 2]):
            counts = Counter(row["source"] for row in subset)
            assert all(
                abs(counts[source] - len(subset) * n / len(ROWS)) < 2.5
                for source, n in SIZES.items()
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    df = table(spark, ROWS, "doc_id source")
    runs = [
        assign_shards(df, 4),
        assign_shards(df.repartition(5), 4),
        assign_shards(df, 4, seed=1),
    ]
    baseline, repartitioned, reseeded = (
        collect_row_counts(run, "doc_id", "shard", "slot") for run in runs
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    assignments = collect_row_counts(
        assign_shards(table(spark, ROWS[:n_rows], "doc_id source"), 16), "shard", "slot"
    )
    assert len(assignments) == n_rows and all(
        0 <= shard < 16 and slot == 0 for shard, slot in assignments
    )
