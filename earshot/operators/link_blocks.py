"""Aggregate, for each user or item, the vectors of its partners (the ids it is paired with).

This implements the shuffle used by least-squares updates and by multiplication with the preference matrix.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.batches import (
    to_binary_array,
    to_matrix,
    compress_table,
    decompress_tables,
    coalesce_batches,
    find_runs,
    compress_array,
    decompress_array,
)
from earshot.functions.vectors import is_finite
from earshot.operators.cleaning import aggregate_by_member
from earshot.operators.skew import MAX_HOT_KEYS, hash_block_column, apply_per_block
from earshot.session import block_limit, group_limit, task_count
from earshot.sources.scratch import release, settled, register_scratch_view

OPPOSITE_SIDE = {"user": "item", "item": "user"}

MIN_LINKS_PER_BLOCK = 20_000

# Above this many pairs per block, an id's partial aggregates are smaller than its partners' vectors.
HOT_LINKS_PER_BLOCK = 200

# Approximate batch sizes within a task: values processed and pairs sorted at a time.
MAX_VALUES_PER_BATCH = 200_000
LINKS_PER_BATCH = 1_000_000

# Approximate number of vector values buffered before they are compressed into per-block messages.
MAX_VALUES_PER_MESSAGE = 500_000

# Approximate size of a packed row, and maximum size of a block slice.
LINKS_PER_ROW, PARTNERS_PER_ROW = 40_000, 10_000
LINKS_PER_SLICE = 2_500_000

BLOCK_SCHEMA = "block int, links binary, partners array<long>"

Columns = Mapping[str, np.ndarray | pa.Array]

# Builds the expression that computes a vector from its id alone.
ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class Reduction:
    """An aggregation over partner vectors.

    ``whole`` takes vectors of shape (ids, partners, length), and weights and partner ids of shape (ids, partners),
    and returns the columns declared in ``schema``. Hot ids use two-phase aggregation instead. ``summarize`` takes
    the vectors and weights of a subset of partners and returns one partial aggregate row per id. Partial
    aggregates must sum to the aggregate over all partners, with shorter rows zero-padded at the end. ``finish``
    converts the summed aggregates to the output columns.
    """

    whole: Callable[[np.ndarray, np.ndarray, np.ndarray], Columns]
    schema: str
    summarize: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    finish: Callable[[np.ndarray], Columns] | None = None

    @classmethod
    def of_sums(cls, summarize: Callable, finish: Callable, schema: str) -> "Reduction":
        """Build a reduction that applies ``summarize`` and then ``finish`` to every id."""
        return cls(
            lambda vectors, weights, _: finish(summarize(vectors, weights)),
            schema,
            summarize,
            finish,
        )


@dataclass(frozen=True)
class Shape:
    """Statistics used to partition a table of pairs into blocks.

    ``n_unusable`` counts ids that are null or have an invalid weight.
    ``hot`` holds ``id, n_pairs`` for each kind that has hot ids.
    """

    n_users: int
    n_items: int
    n_unusable: int
    n_pairs: int
    n_blocks: int
    hot: Mapping[str, pa.Table]

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        max_links: int | None = None,
        link_cost_factor: float = 1.0,
    ) -> "Shape":
        """Compute statistics for materialized pairs in a single pass.

        Hot ids need an extra stage. Once any id is too large for a task, all ids that benefit are treated as hot.
        A block stores each partner's vector once, so each additional pair with that partner counts only
        ``link_cost_factor`` towards ``max_links``.
        """
        spark = pairs.sparkSession
        is_usable = is_finite(col("weight")) & (col("weight") > 0)
        id_stats = aggregate_by_member(
            pairs, count("*").alias("n_pairs"), bool_and(is_usable).alias("is_usable")
        )
        id_stats = settled(id_stats)
        *counts, n_pairs, max_degree = id_stats.selectExpr(
            "count_if(kind = 'user')",
            "count_if(kind = 'item')",
            "count_if(id IS NULL OR NOT is_usable)",
            "coalesce(sum(n_pairs) div 2, 0)",
            "coalesce(max(n_pairs), 0)",
        ).first()
        max_links, cores = (
            max_links or block_limit(spark),
            spark.sparkContext.defaultParallelism,
        )
        n_blocks = task_count(
            spark, n_pairs, at_least=MIN_LINKS_PER_BLOCK, at_most=max_links
        )
        hot = {}
        if max_degree > group_limit(spark):
            high_degree = id_stats.where(
                col("n_pairs") > min(group_limit(spark), HOT_LINKS_PER_BLOCK * n_blocks)
            )
            hot_keys = (
                high_degree.orderBy(desc("n_pairs"), "kind", "id")
                .limit(MAX_HOT_KEYS)
                .toArrow()
            )
            hot = {
                kind: hot_keys.filter(pc.field("kind") == kind).select(
                    ["id", "n_pairs"]
                )
                for kind in OPPOSITE_SIDE
            }
        shape = cls(
            *counts,
            n_pairs,
            n_blocks,
            {kind: ids for kind, ids in hot.items() if ids.num_rows},
        )
        if link_cost_factor < 1 and n_blocks > cores:
            buckets = id_stats.groupBy("kind", floor(log2("n_pairs")))
            degree_histogram = buckets.agg(
                count("*").alias("n_ids"), avg("n_pairs").alias("degree")
            ).collect()
            candidates = (
                replace(shape, n_blocks=n) for n in range(cores, n_blocks, cores)
            )
            shape = next(
                (
                    c
                    for c in candidates
                    if c._load(degree_histogram, link_cost_factor) <= max_links
                ),
                shape,
            )
        release(id_stats)
        return shape

    @property
    def n_slices(self) -> int:
        """Number of slices per block. Packing slice by slice avoids decompressing all of a block's pairs at once."""
        return 1 + self.n_pairs // (self.n_blocks * LINKS_PER_SLICE)

    def with_slice(self, pairs: DataFrame, kind: str, output_col: str) -> DataFrame:
        """Add each pair's slice number, hashed from its ``kind`` id, or from its partner if that id is hot.

        Hot ids get dedicated blocks if they fill at least one, so the remaining pairs span fewer blocks.
        """
        id_col, partner_col = (
            col(f"{side}_id").cast("long") for side in (kind, OPPOSITE_SIDE[kind])
        )
        n_total = self.n_blocks * self.n_slices
        if kind not in self.hot:
            return pairs.withColumn(output_col, hash_block_column(n_total, id_col))
        hot = pairs.sparkSession.createDataFrame(self.hot[kind]).selectExpr(
            f"id AS {kind}_id", "true AS is_hot"
        )
        n_hot = self._n_hot_blocks(kind) * self.n_slices
        by_partner = hash_block_column(n_hot or n_total, partner_col)
        by_id = hash_block_column(n_total - n_hot, id_col)
        slice_id = when(col("is_hot"), by_partner).otherwise(n_hot + by_id)
        return (
            pairs.join(broadcast(hot), f"{kind}_id", "left")
            .withColumn(output_col, slice_id)
            .drop("is_hot")
        )

    def with_block(self, pairs: DataFrame, kind: str, output_col: str) -> DataFrame:
        """Add the number of the block that contains each pair's slice."""
        return self.with_slice(pairs, kind, output_col).withColumn(
            output_col, expr(f"int({output_col} div {self.n_slices})")
        )

    def routes(self, pairs: DataFrame, kind: str) -> DataFrame:
        """Return, for each partner, the blocks that need its vector when pairs are partitioned by ``kind``."""
        assigned = self.with_block(pairs, kind, "block")
        return assigned.groupBy(f"{OPPOSITE_SIDE[kind]}_id").agg(
            collect_set("block").alias("routes")
        )

    def _n_hot_blocks(self, kind: str) -> int:
        n_hot_pairs = (
            pc.sum(self.hot[kind]["n_pairs"]).as_py() if kind in self.hot else 0
        )
        return min(self.n_blocks - 1, self.n_blocks * n_hot_pairs // self.n_pairs)

    def _load(self, degree_histogram: list[Row], link_cost_factor: float) -> float:
        """Estimate the load of the largest block, where one unit is a pair with a distinct partner."""
        n_links = self.n_pairs / self.n_blocks
        n_partners = 0.0
        for kind, partner_kind in OPPOSITE_SIDE.items():
            buckets, n_hot = [
                row for row in degree_histogram if row.kind == partner_kind
            ], self._n_hot_blocks(kind)
            miss_prob = 1 - 1 / (self.n_blocks - n_hot)
            per_regular_block = sum(
                row.n_ids * (1 - miss_prob**row.degree) for row in buckets
            )
            per_hot_block = sum(row.n_ids for row in buckets) / (n_hot or self.n_blocks)
            n_partners = max(n_partners, per_regular_block, per_hot_block)
        return link_cost_factor * n_links + (1 - link_cost_factor) * min(
            n_partners, n_links
        )


class LinkBlocks:
    """Pairs partitioned into bounded-size blocks by user or by item, according to ``kind``.

    All pairs of a regular id are in one slice of one block. A hot id's pairs are spread across many blocks, and
    its partial aggregates are summed afterwards. A partner's vector is sent once to each block that needs it,
    not once per pair. ``pairs`` is read several times, so it should be materialized. With ``reused``, blocks are
    cached on executor disk until released, and only vectors are shuffled to them.
    With ``summing``, a pair may appear in a few duplicate rows, whose weights are summed.
    """

    def __init__(
        self,
        pairs: DataFrame,
        kind: str,
        shape: Shape | None = None,
        reused: bool = False,
        summing: bool = False,
    ):
        self.kind = kind
        self._pairs = pairs
        self._shape = shape or Shape.of(pairs)
        self._partner, n_blocks = f"{OPPOSITE_SIDE[kind]}_id", self._shape.n_blocks
        # ``onward`` is the block that contains the same pair when partitioning by the opposite side.
        assigned = self._shape.with_block(
            self._shape.with_slice(pairs, kind, "slice"), OPPOSITE_SIDE[kind], "onward"
        )
        id_exprs = f"bigint({kind}_id) AS id", f"bigint({self._partner}) AS partner"
        links = assigned.selectExpr(
            *id_exprs, "double(weight) AS weight", "slice", "onward"
        )
        serialized = links.mapInArrow(
            _serialize_link_batches, "slice int, links binary"
        )
        serialized = serialized.selectExpr(
            "*", f"int(slice div {self._shape.n_slices}) AS block"
        )
        blocks = apply_per_block(
            serialized, n_blocks, partial(_pack_link_block, summing), BLOCK_SCHEMA
        )
        self._is_cached = reused and n_blocks > 1
        if self._is_cached:
            self._label = _balanced_partition_keys(pairs.sparkSession, n_blocks)[
                col("block")
            ]
            self._blocks = self._placed(blocks).persist(StorageLevel.DISK_ONLY)
            self._blocks.count()
        else:
            self._blocks = settled(blocks)

    def routes(self) -> DataFrame:
        """Return each id with its ``routes``, the opposite side's blocks that need its vector."""
        routes = self._blocks.select("links").mapInArrow(
            _read_routes, "id long, routes array<int>"
        )
        if self.kind in self._shape.hot:
            hot = routes.sparkSession.createDataFrame(
                self._shape.hot[self.kind]
            ).select("id")
            routes = routes.join(broadcast(hot), "id", "anti").union(
                self._to_all_blocks(hot)
            )
        return routes.withColumnRenamed("id", f"{self.kind}_id")

    def reduce(
        self,
        partners: DataFrame,
        length: int,
        reduction: Reduction,
        features_fn: ColumnTransform | None = None,
    ) -> DataFrame:
        """Return one row per id with the reduction's columns. Partners without ``features`` count as zero vectors.

        Each row also has the id's ``routes`` to the opposite side. If ``partners`` already has ``routes``, no join
        is needed. If ``features_fn`` generates the ``features`` of all partners, cached blocks evaluate it locally
        and no vectors are shuffled.
        """
        if "routes" not in partners.columns:
            routes = self._shape.routes(self._pairs, self.kind)
            partners = routes.join(
                partners.select(self._partner, "features"), self._partner
            )
        element = (
            np.float32
            if partners.schema["features"].dataType.simpleString() == "array<float>"
            else np.float64
        )
        n_blocks = self._shape.n_blocks
        hot_ids = (
            self._shape.hot[self.kind]["id"].to_numpy()
            if self.kind in self._shape.hot
            else np.empty(0, np.int64)
        )
        routed = partners.selectExpr(f"{self._partner} AS id", "features", "routes")
        messages = routed.mapInArrow(
            partial(_build_vector_messages, element, length),
            "block int, ids binary, vectors binary",
        )
        if self._is_cached and features_fn:
            block_inputs = self._blocks.withColumn(
                "features", transform("partners", lambda partner: features_fn(partner))
            )
        elif self._is_cached:
            block_inputs = self._blocks.unionByName(
                self._placed(messages), allowMissingColumns=True
            )
        else:
            block_inputs = self._blocks.unionByName(
                messages, allowMissingColumns=True
            ).repartitionById(n_blocks, "block")
        schema = f"id long, {reduction.schema}"
        result_schema = StructType.fromDDL(
            f"{schema}, routes array<int>, summary binary, is_part boolean"
        )
        empty_table = to_arrow_schema(result_schema).empty_table()

        def process_block(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tables in _reduce_block(reduction, element, length, hot_ids, block):
                yield from pa.concat_tables(
                    [empty_table, *tables], promote_options="default"
                ).combine_chunks().to_batches()

        results = block_inputs.groupBy("block").applyInArrow(
            process_block, result_schema
        )
        if not len(hot_ids):
            return results.drop("summary", "is_part").withColumnRenamed(
                "id", f"{self.kind}_id"
            )
        materialized = settled(results)
        partials = materialized.where("is_part").select(
            "id", "summary", hash_block_column(n_blocks, "id")
        )
        hot_results = settled(
            apply_per_block(
                partials,
                n_blocks,
                partial(_finalize_partial_aggregates, reduction),
                schema,
            )
        )
        combined = (
            materialized.where("is_part IS NULL")
            .drop("summary", "is_part")
            .unionByName(self._to_all_blocks(hot_results))
        )
        return register_scratch_view(
            combined.withColumnRenamed("id", f"{self.kind}_id"),
            materialized,
            hot_results,
        )

    def sum_partners(self, partners: DataFrame, length: int) -> DataFrame:
        """Return the unweighted sum of each id's partner ``features``, serialized with ``to_binary_array``."""
        sum_reduction = Reduction.of_sums(
            lambda vectors, _: vectors.sum(axis=1),
            lambda sums: {"features": to_binary_array(sums)},
            "features binary",
        )
        return self.reduce(partners, length, sum_reduction)

    def release(self) -> None:
        """Release the stored blocks. DataFrames returned by ``reduce`` remain readable."""
        release(self._blocks.unpersist())

    def _placed(self, df: DataFrame) -> DataFrame:
        """Repartition to one block per partition, so a union of two such DataFrames needs no further shuffle."""
        return df.withColumn("block", self._label).repartition(
            self._shape.n_blocks, "block"
        )

    def _to_all_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("routes", sequence(lit(0), lit(self._shape.n_blocks - 1)))


def gram_matrix(vectors: DataFrame, length: int) -> np.ndarray:
    """Compute the ``length`` x ``length`` Gram matrix, the sum of each ``features`` vector's outer product."""
    partials = vectors.select("features").mapInArrow(
        partial(_partial_gram, length), "place long, value double"
    )
    totals = partials.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(length * length)
    gram[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return gram.reshape(length, length)


def _partial_gram(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((length, length))
    for batch in batches:
        vectors = to_matrix(batch["features"])
        gram += vectors.T @ vectors
    yield pa.record_batch({"place": np.arange(gram.size), "value": gram.ravel()})


def _balanced_partition_keys(spark: SparkSession, n: int) -> Column:
    """Return an array of ``n`` keys that ``repartition`` hashes to ``n`` distinct partitions."""
    keys = (
        spark.range(64 * n, numPartitions=1)
        .groupBy(pmod(F.hash("id"), lit(n)))
        .agg(F.min("id"))
    )
    return expr(f"array({', '.join(f'{key}L' for _, key in keys.collect())})")


def _serialize_link_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for links in coalesce_batches(batches, LINKS_PER_BATCH):
        slices, links = (
            links["slice"].to_numpy(),
            links.drop_columns("slice").combine_chunks(),
        )
        order, ids = np.argsort(slices), links["id"].to_numpy()
        starts, _ = find_runs(slices[order])
        payloads = [
            compress_table(links.take(idx[np.argsort(ids[idx])]))
            for idx in np.split(order, starts[1:])
        ]
        yield pa.record_batch({"slice": slices[order[starts]], "links": payloads})


def _pack_link_block(summing: bool, block: pa.Table) -> pa.Table:
    """Pack a block's distinct partners and the adjacency lists of each slice into a few rows."""

    def iter_slices() -> Iterator[pa.Table]:
        for slice_id in block["slice"].unique():
            yield decompress_tables(
                block["links"].filter(pc.equal(block["slice"], slice_id)).to_pylist()
            )

    partners = np.empty(0, np.int64)
    for links in iter_slices():
        partners = np.sort(np.concatenate([partners, links["partner"].to_numpy()]))
        partners = partners[np.append(True, partners[1:] != partners[:-1])]
    payloads = [
        compress_table(members)
        for links in iter_slices()
        for members in _build_member_tables(links, partners, summing)
    ]
    offsets = np.append(
        np.arange(0, len(partners), PARTNERS_PER_ROW), len(partners)
    ).astype(np.int32)
    tables = [
        pa.table({"links": payloads}),
        pa.table({"partners": pa.ListArray.from_arrays(offsets, partners)}),
    ]
    packed = pa.concat_tables(tables, promote_options="default")
    return packed.append_column("block", pa.repeat(block["block"][0], packed.num_rows))


def _build_member_tables(
    links: pa.Table, partners: np.ndarray, summing: bool
) -> Iterator[pa.Table]:
    """Build a slice's adjacency lists in ascending degree order, split into one table per packed row.

    Each id has ``places`` (indices into the block's ``partners``), the matching ``weights``, and its ``routes``.
    """
    (slice_partners, partner_idx), (ids, id_idx) = _factorize_ids(
        links["partner"]
    ), _factorize_ids(links["id"])
    partner_idx = np.searchsorted(partners, slice_partners).astype(np.int32)[
        partner_idx
    ]
    pair_keys = id_idx.astype(np.int64) << 32 | partner_idx
    order = np.argsort(pair_keys)
    weights = links["weight"].to_numpy()[order]
    if summing:
        starts, _ = find_runs(pair_keys[order])
        order = order[starts]
        weights = np.add.reduceat(weights, starts)
    degrees = np.bincount(id_idx[order])
    offsets = np.append(0, np.cumsum(degrees)).astype(np.int32)
    members = pa.table(
        {
            "id": ids,
            "places": pa.ListArray.from_arrays(offsets, partner_idx[order]),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "routes": _distinct_blocks_per_run(
                links["onward"].to_numpy()[order], degrees
            ),
        }
    )
    degree_order = np.argsort(degrees, kind="stable")
    split_points = find_runs(np.cumsum(degrees[degree_order]) // LINKS_PER_ROW)[0][1:]
    return (members.take(chunk) for chunk in np.split(degree_order, split_points))


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id among them."""
    distinct = np.sort(ids.unique())
    return distinct, pc.index_in(ids, pa.array(distinct)).to_numpy()


def _read_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["links"].drop_null().to_pylist():
            yield from decompress_tables([payload]).select(
                ["id", "routes"]
            ).to_batches()


def _build_vector_messages(
    element: type, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-block messages with the vectors that the block needs and their sorted, delta-encoded ids."""
    for senders in coalesce_batches(batches, MAX_VALUES_PER_MESSAGE // length):
        senders = senders.sort_by("id")
        ids = senders["id"].to_numpy().astype(np.int64)
        vectors = to_matrix(senders["features"]).astype(element)
        rows, blocks = (
            fn(senders["routes"]).to_numpy()
            for fn in (pc.list_parent_indices, pc.list_flatten)
        )
        order = np.argsort(blocks, kind="stable")
        for idx in np.split(order, find_runs(blocks[order])[0])[1:]:
            deltas = np.diff(ids[rows[idx]], prepend=0)
            values = vectors.take(rows[idx], axis=0)
            yield pa.record_batch(
                {
                    "block": blocks[idx[:1]],
                    "ids": [compress_array(deltas)],
                    "vectors": [compress_array(values)],
                }
            )


def _reduce_block(
    reduction: Reduction,
    element: type,
    length: int,
    hot_ids: np.ndarray,
    block: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.Table]]:
    """Yield the results for one packed row at a time.

    Vectors are buffered once, in arrival order. Row 0 of the buffer is a zero vector for missing partners.
    """
    payloads = []
    partner_chunks = []
    encoded_ids = []
    vector_buffer = bytearray(np.zeros(length, element).data)
    for batch in block:
        payloads += batch["links"].drop_null().to_pylist()
        partner_chunks.append(batch["partners"].flatten().to_numpy().copy())
        if "features" in batch.schema.names:
            encoded_ids.append(compress_array(np.diff(partner_chunks[-1], prepend=0)))
            vector_buffer.extend(batch["features"].flatten().flatten().to_numpy().data)
            continue
        encoded_ids += batch["ids"].drop_null().to_pylist()
        for values in batch["vectors"].drop_null():
            vector_buffer.extend(decompress_array(values.as_py(), element).data)
    if not payloads:
        return
    partners = np.concatenate(partner_chunks)
    partner_chunks.clear()
    partners.sort()
    vectors = np.frombuffer(vector_buffer, element).reshape(-1, length)
    vector_rows = _get_partner_positions(partners, encoded_ids)

    def gather_vectors(partner_idx: np.ndarray) -> np.ndarray:
        return vectors.take(vector_rows.take(partner_idx), axis=0).astype(
            np.float64, copy=False
        )

    for payload in payloads:
        members, results = decompress_tables([payload]), []
        partner_idx, weights = (
            pc.list_flatten(members[name]).to_numpy() for name in ("places", "weights")
        )
        ids = members["id"].to_numpy()
        degrees = pc.list_value_length(members["places"]).to_numpy()
        starts = np.cumsum(degrees) - degrees
        is_hot = np.isin(ids, hot_ids)
        for member in np.flatnonzero(is_hot):
            chunks = np.array_split(
                starts[member] + np.arange(degrees[member]),
                1 + degrees[member] // LINKS_PER_ROW,
            )
            total = _sum_partial_aggregates(
                [
                    reduction.summarize(
                        gather_vectors(partner_idx[None, idx]), weights[None, idx]
                    )[0]
                    for idx in chunks
                ]
            )
            results.append(
                pa.table(
                    {
                        "id": ids[[member]],
                        "summary": to_binary_array(total[None]),
                        "is_part": is_hot[[member]],
                    }
                )
            )
        for group in _batch_by_degree(np.flatnonzero(~is_hot), degrees, length):
            idx = starts[group, None] + np.arange(degrees[group[0]])
            columns = reduction.whole(
                gather_vectors(partner_idx[idx]),
                weights[idx],
                partners[partner_idx[idx]],
            )
            results.append(
                pa.table(
                    {
                        "id": ids[group],
                        **columns,
                        "routes": members["routes"].take(group),
                    }
                )
            )
        yield results


def _get_partner_positions(
    partners: np.ndarray, encoded_ids: list[bytes]
) -> np.ndarray:
    """Return the 1-based position of each sorted partner among the received ids, or 0 if it sent no vector."""
    positions = np.zeros(len(partners), np.int32)
    offset = 0
    for deltas in encoded_ids:
        ids = np.cumsum(decompress_array(deltas, np.int64))
        partner_idx = np.searchsorted(partners[:-1], ids)
        matched = np.flatnonzero(partners[partner_idx] == ids)
        positions[partner_idx[matched]] = offset + 1 + matched
        offset += len(ids)
    return positions


def _distinct_blocks_per_run(
    blocks: np.ndarray, run_lengths: np.ndarray
) -> pa.ListArray:
    run_prefixes = np.arange(len(run_lengths) + 1) << 32
    keys = np.sort(np.repeat(run_prefixes[:-1], run_lengths) | blocks)
    keys = keys[find_runs(keys)[0]]
    return pa.ListArray.from_arrays(
        np.int32(np.searchsorted(keys, run_prefixes)), keys.astype(np.int32)
    )


def _finalize_partial_aggregates(reduction: Reduction, block: pa.Table) -> pa.Table:
    order = np.argsort(block["id"].to_numpy())
    ids = block["id"].to_numpy()[order]
    partials = [np.frombuffer(summary.as_buffer()) for summary in block["summary"]]
    starts, _ = find_runs(ids)
    totals = [
        _sum_partial_aggregates([partials[i] for i in idx])
        for idx in np.split(order, starts[1:])
    ]
    return pa.table({"id": ids[starts], **reduction.finish(_pad_to_matrix(totals))})


def _sum_partial_aggregates(partials: list[np.ndarray]) -> np.ndarray:
    return _pad_to_matrix(partials).sum(axis=0)


def _pad_to_matrix(arrays: list[np.ndarray]) -> np.ndarray:
    matrix = np.zeros((len(arrays), max(map(len, arrays))))
    for row, values in zip(matrix, arrays):
        row[: len(values)] = values
    return matrix


def _batch_by_degree(
    members: np.ndarray, degrees: np.ndarray, length: int
) -> list[np.ndarray]:
    """Split degree-sorted members into equal-degree batches of up to about ``MAX_VALUES_PER_BATCH`` values."""
    batch_ids = (
        np.cumsum(length * np.maximum(degrees[members], length // 8, dtype=np.int64))
        // MAX_VALUES_PER_BATCH
    )
    return np.split(members, find_runs(batch_ids + degrees[members])[0])[1:]
