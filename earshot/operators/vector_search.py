"""Maximum inner product search between two DataFrames of vectors, without scoring every pair.

Indexed vectors are clustered by direction into cells. Each cell lies inside a cone, whose angle and maximum
norm give an upper bound on any score in it (Koenigstein, Ram and Shavitt, CIKM 2012). A query first scores
a few vectors from each cell to get a lower bound on its k-th best score, then probes only the cells whose
upper bound reaches it. Neighbouring cells form a shard, and a query is routed to a shard once regardless of
how many of its cells it probes. Each task loads a shard once, splits its cells into narrower cones, and scores
a whole tile of queries against it. Neither DataFrame is collected or broadcast: tasks share only the cell
summary, whose size is capped.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    percentile,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from earshot.functions.batches import to_matrix, find_runs
from earshot.functions.cones import (
    HEAD_SIZE,
    RecordLayout,
    SearchStats,
    assign_cells,
    keep_contenders,
    kd_partition,
    pack_blocks,
    plan_visits,
    rank_matches,
    score_visits,
    send_by_query,
    fit_spherical_kmeans,
    summarize_cells,
)
from earshot.functions.randomness import DEFAULT_SEED, seeded_hash
from earshot.functions.vectors import is_valid_vector
from earshot.operators.skew import apply_per_block
from earshot.session import group_limit, task_count
from earshot.sources.scratch import materialize, settled

# Limits on the number of cells and the total number of values in the cell summary.
MAX_CELLS = 4_096
MAX_SUMMARY_VALUES = 4_000_000

SAMPLE_PER_CELL = 16
CALIBRATION_QUERIES = 1_000
MAX_BRUTE_FORCE_QUERIES = 100
MIN_QUERIES_PER_TASK = 500
MAX_QUERIES_PER_TASK = 200_000
SHARD_BYTES = 128 * 2**20

# Matches to rank per query block in the worst case, where every shard returns the full number requested.
MIN_MATCHES_PER_BLOCK = 200_000
MAX_MATCHES_PER_BLOCK = 5_000_000

# Queries per tile: TILE_RATIO times a lane's capacity, and at least one per COPIES_PER_QUERY indexed vectors.
# Index replication therefore scales with the number of queries, not with queries times vectors.
TILE_RATIO, COPIES_PER_QUERY = 10, 2

BLOCK_SCHEMA = "cell long, size long, members binary, head binary, longest double, shortest double, cosine double, first_id long"
MATCH_SCHEMA = "id long, match_id long, score double, probe int"
PACK_SCHEMA = "block int, rows binary"


class VectorIndex:
    """A search index over ``id, features``. Ids must be distinct, and vectors finite and of equal length.

    If no search will request more than ``max_k`` matches, setting it lets the index keep only that many
    duplicates of a vector per block, since the rest could never be returned. ``work`` holds accumulators
    for the vectors loaded by searches and the pairs scored beyond each cell's head vectors.
    """

    def __init__(self, vectors: DataFrame, length: int, max_k: int | None = None):
        vectors = vectors.select(col("id").cast("long"), "features")
        self._vector_type = vectors.schema["features"].dataType.simpleString()
        self._layout = RecordLayout(
            length, {"array<float>": "f4", "array<double>": "f8"}[self._vector_type]
        )
        self._max_k = max_k
        self.work = SearchStats(
            *(
                vectors.sparkSession.sparkContext.accumulator(0)
                for _ in SearchStats._fields
            )
        )
        centroids = _choose_centroids(vectors, length)
        schema = f"id long, features {self._vector_type}, cell long, norm double"
        self._blocks = settled(
            vectors.mapInArrow(partial(assign_cells, centroids), schema)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell", desc("norm"), "features", "id")
            .mapInArrow(
                partial(pack_blocks, self._layout, centroids, max_k), BLOCK_SCHEMA
            )
        )
        summary = self._summarize()
        self._cells = (
            summarize_cells(self._layout, centroids, summary)
            if summary.num_rows
            else None
        )
        self._sizes = summary["size"].to_numpy()
        # Split large cells into sub-partitions (lanes) so that no single task has to scan all of one.
        self._n_lanes = np.ceil(self._sizes / group_limit(vectors.sparkSession)).astype(
            int
        )

    def top_k(self, queries: DataFrame, k: int, probes: int | None = None) -> DataFrame:
        """Return each query's top ``k`` matches as ``id, rank, match_id, score``, breaking ties by smaller id.

        The search is exact by default. Setting ``probes`` skips the less promising cells: the number of
        results is unchanged and scores remain exact, but a better match may be missed.
        """
        return self._ranked(queries, k, probes).select(
            "id", "rank", "match_id", "score"
        )

    def candidates(self, queries: DataFrame, depth: Column) -> DataFrame:
        """Return unranked ``id, match_id, score`` rows that include each query's top ``depth`` matches."""
        self._allow_any_depth()
        if self._cells is None:
            return queries.sparkSession.createDataFrame([], MATCH_SCHEMA).drop("probe")
        visits, score_fn, _ = self._planned(queries, queries.count(), depth, None)
        return visits.mapInArrow(score_fn, MATCH_SCHEMA).drop("probe")

    def top_k_without(
        self, queries: DataFrame, k: int, excluded: DataFrame, depth: Column
    ) -> DataFrame:
        """Return the exact ``top_k`` without the ``excluded`` pairs (``id, match_id``), counted in ``n_excluded``.

        A query's ``depth`` must be at least ``k`` plus that count, so this suits queries with few exclusions.
        """
        self._allow_any_depth()
        return self._merged(queries, k, depth, None, excluded).select(
            "id", "rank", "match_id", "score", "n_excluded"
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, seed: int = DEFAULT_SEED
    ) -> int:
        """Return the minimum number of probes that reaches the target ``recall`` on a sample of queries."""
        sample = queries.orderBy(seeded_hash("calibration", seed, "id")).limit(
            CALIBRATION_QUERIES
        )
        required_probes = (
            self._ranked(materialize(sample), k, MAX_CELLS)
            .agg(percentile("probe", recall))
            .first()[0]
        )
        return math.ceil(required_probes or 0)

    def _ranked(self, queries: DataFrame, k: int, probes: int | None) -> DataFrame:
        if self._max_k is not None and k > self._max_k:
            raise ValueError(
                f"This index serves at most {self._max_k} matches per query"
            )
        return self._merged(queries, k, lit(k), probes)

    def _allow_any_depth(self) -> None:
        if self._max_k is not None:
            raise ValueError(
                "An index with max_k cannot serve a depth that varies by query"
            )

    def _merged(
        self,
        queries: DataFrame,
        k: int,
        depth: Column,
        probes: int | None,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return ranked matches, shuffled as compressed columns and sorted only within bounded query blocks."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        spark = queries.sparkSession
        schema = f"{MATCH_SCHEMA}, rank int, n_excluded long"
        if self._cells is None:
            return spark.createDataFrame([], schema)
        n_queries, n_requested = queries.agg(
            count("*"), F.sum(least(depth, lit(int(self._sizes.sum()))))
        ).first()
        visits, score_fn, n_shards = self._planned(queries, n_queries, depth, probes)
        max_matches = int(n_requested or 0) * n_shards
        n_blocks = task_count(
            spark,
            max_matches,
            at_least=MIN_MATCHES_PER_BLOCK,
            at_most=MAX_MATCHES_PER_BLOCK,
        )
        pack_fn = partial(send_by_query, n_blocks)
        packed = visits.mapInArrow(
            lambda batches: pack_fn(score_fn(batches)), PACK_SCHEMA
        )
        packed = packed.withColumn("is_excluded", lit(False))
        if excluded is not None:
            excluded_pairs = excluded.selectExpr(
                "bigint(id) AS id", "bigint(match_id) AS match_id"
            ).dropna()
            packed = packed.union(
                excluded_pairs.mapInArrow(pack_fn, PACK_SCHEMA).withColumn(
                    "is_excluded", lit(True)
                )
            )
        return apply_per_block(packed, n_blocks, partial(rank_matches, k), schema)

    def _planned(
        self, queries: DataFrame, n_queries: int, depth: Column, probes: int | None
    ) -> tuple[DataFrame, Callable, int]:
        """Return the shards co-partitioned with their queries, the scoring function, and the number of shards."""
        spark = queries.sparkSession
        n_tasks = task_count(
            spark,
            n_queries,
            at_least=MIN_QUERIES_PER_TASK,
            at_most=MAX_QUERIES_PER_TASK,
        )
        tile_size = max(
            TILE_RATIO * group_limit(spark), int(self._sizes.sum()) // COPIES_PER_QUERY
        )
        n_tiles = min(n_tasks, 1 + n_queries // tile_size)
        shards, blocks = self._sharded(
            min(n_tasks, spark.sparkContext.defaultParallelism)
        )
        visits = (
            queries.select(
                "id",
                depth.cast("long").alias("depth"),
                col("features").cast(self._vector_type),
            )
            .withColumn("id", col("id").cast("long"))
            .repartition(n_tasks, "id")
            .mapInArrow(
                partial(plan_visits, self._cells, shards, probes),
                "shard long, visits binary",
            )
            .withColumn("tile", spark_partition_id() % n_tiles)
        )
        copartitioned = (
            blocks.withColumn("tile", explode(sequence(lit(0), lit(n_tiles - 1))))
            .unionByName(visits, allowMissingColumns=True)
            .selectExpr(
                f"int(shard * {n_tiles} + tile) AS part", "lane", "members", "visits"
            )
            .repartitionById(len(shards) * n_tiles, "part")
            .sortWithinPartitions("part", asc_nulls_last("lane"))
        )
        return (
            copartitioned,
            partial(score_visits, self._layout, self._cells.longest, self.work),
            len(shards),
        )

    def _sharded(self, min_shards: int) -> tuple[list[np.ndarray], DataFrame]:
        """Group lanes of similar direction into shards of similar size.

        Return each shard's cell indices for ``plan_visits``, and the blocks labelled with shard and lane.
        """
        cell_order = np.concatenate([*kd_partition(self._cells.axes, 1)])
        lane_cells = np.repeat(cell_order, self._n_lanes[cell_order])
        lane_sizes = (self._sizes / self._n_lanes)[lane_cells]
        n_shards = min_shards * math.ceil(
            lane_sizes.sum() * self._layout.member.itemsize / (min_shards * SHARD_BYTES)
        )
        shard_starts, lanes_per_shard = find_runs(
            (np.cumsum(lane_sizes) - lane_sizes) * n_shards // lane_sizes.sum()
        )
        cell_starts, lanes_per_cell = np.zeros((2, self._cells.numbers[-1] + 1), int)
        (
            cell_starts[self._cells.numbers[cell_order]],
            lanes_per_cell[self._cells.numbers[cell_order]],
        ) = find_runs(lane_cells)
        lane = _entry(cell_starts, "cell") + pmod(
            F.hash("first_id"), _entry(lanes_per_cell, "cell")
        )
        lane_shards = np.repeat(np.arange(len(shard_starts)), lanes_per_shard)
        blocks = self._blocks.select(lane.alias("lane"), "members").withColumn(
            "shard", _entry(lane_shards, "lane")
        )
        return np.split(lane_cells, shard_starts[1:]), blocks.withColumn(
            "lane", col("lane") - _entry(shard_starts, "shard")
        )

    def _summarize(self) -> pa.Table:
        next_max_norm = lead("longest", default=0.0).over(
            Window.partitionBy("cell").orderBy(desc("longest"))
        )
        return (
            self._blocks.withColumn("runner_up", next_max_norm)
            .groupBy("cell")
            .agg(
                F.sum("size").alias("size"),
                max_by("head", "longest").alias("head"),
                *(F.max(name).alias(name) for name in ("longest", "runner_up")),
                *(
                    F.min(name).alias(name)
                    for name in ("shortest", "cosine", "first_id")
                ),
            )
            .toArrow()
            .sort_by("cell")
        )


def prune_candidate_vectors(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Prune the vectors to be indexed without changing any query's top ``k`` matches.

    With at most ``MAX_BRUTE_FORCE_QUERIES`` queries, every vector is scored map-side so that only the best
    candidates are shuffled. Otherwise ``vectors`` is returned unchanged.
    """
    collected_queries = (
        queries.select("features").limit(MAX_BRUTE_FORCE_QUERIES + 1).toArrow()
    )
    if not 0 < collected_queries.num_rows <= MAX_BRUTE_FORCE_QUERIES:
        return vectors
    return settled(
        vectors.mapInArrow(
            partial(keep_contenders, to_matrix(collected_queries["features"]), k),
            vectors.schema,
        )
    )


def find_top_k_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``VectorIndex.top_k`` on unvalidated vectors.

    Null, empty and non-finite vectors are skipped, and only vectors of equal length are compared.
    """
    queries, vectors = (
        df.filter(is_valid_vector("features")).select(
            "id", col("features").cast("array<double>")
        )
        for df in (queries, vectors)
    )
    length = size("features")
    lengths = [
        row[0]
        for row in queries.select(length)
        .intersect(vectors.select(length).distinct())
        .collect()
    ]
    results = [
        VectorIndex(vectors.filter(length == n), n, k).top_k(
            queries.filter(length == n), k
        )
        for n in lengths or [1]
    ]
    return reduce(DataFrame.union, results)


def _entry(values: np.ndarray, index_col: str) -> Column:
    return expr(f"array({', '.join(map(str, values))})[int({index_col})]")


def _choose_centroids(vectors: DataFrame, length: int) -> np.ndarray:
    """Fit about sqrt(n) / 2 centroids for n vectors, which balances routing cost against scoring cost.

    Centroids are fitted on a bounded sample. They affect how much is pruned, never the result of an exact search.
    """
    max_cells = max(1, min(MAX_CELLS, MAX_SUMMARY_VALUES // (HEAD_SIZE * length)))
    nonzero_vectors = vectors.filter(exists("features", lambda x: x != 0))
    n_vectors = nonzero_vectors.count()
    n_cells = min(max_cells, 1 + math.isqrt(n_vectors) // 2)
    sample_size = SAMPLE_PER_CELL * n_cells
    sample_key = pmod(xxhash64("id"), lit(max(n_vectors, 1)))
    # Filter before the limit so that each task does not send a full-size sample of its own.
    sample = (
        nonzero_vectors.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()
    )
    return (
        fit_spherical_kmeans(to_matrix(sample["features"]), n_cells)
        if sample.num_rows
        else np.eye(1, length)
    )
