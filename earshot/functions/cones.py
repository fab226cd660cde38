"""Executor-side steps of the vector search. See ``operators.vector_search`` for the overall algorithm.

Vectors are passed between steps as packed records, so Spark shuffles only a few large rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from earshot.functions.batches import (
    to_matrix,
    as_raw_records,
    pack_records,
    compress_table,
    decompress_tables,
    coalesce_batches,
    pack_by_block,
    positions_in_runs,
    find_runs,
)
from earshot.functions.randomness import hash_to_blocks

# Number of highest-norm vectors per cell that every query is scored against before it is routed to shards.
HEAD_SIZE = 20

# Bounds are relaxed by more than the floating-point error of a dot product and of an angle.
SCORE_TOLERANCE = 1e-12
ANGLE_TOLERANCE = 1e-6

# Limits on how much a task holds in memory at once.
SCORES_PER_STEP = 1_000_000
VISITS_PER_STEP = 4_096

# Minimum size of a segment's first band. Every band also includes all vectors down to this fraction of its max norm.
FIRST_BAND, BAND_SHARE = 32, 0.9
LEAF_SIZE = 128

EMPTY_MATCHES = pa.schema(
    {"id": "int64", "match_id": "int64", "score": "float64", "probe": "int32"}
).empty_table()


@dataclass(frozen=True)
class RecordLayout:
    """Packed record layout for vectors of a given dimension and element type."""

    length: int
    element: str

    @property
    def member(self) -> np.dtype:
        """The dtype of an indexed vector. ``n_copies`` counts the duplicates with smaller ids directly before it."""
        return np.dtype(
            [
                ("id", "i8"),
                ("norm", "f8"),
                ("n_copies", "i8"),
                ("vector", self.element, (self.length,)),
            ]
        )


@dataclass(frozen=True)
class Cells:
    """Summary of the non-empty cells, each split into a head of its highest-norm vectors and a tail of the rest.

    A cell's vectors lie within its half angle of its axis, and its tail norm is an upper bound on norms in the tail.
    ``heads`` stores all heads in one matrix whose columns are every cell's first vector, then every cell's second,
    and so on. Short heads are padded with repeated vectors, which ``padding`` masks with negative infinity.
    """

    numbers: np.ndarray
    axes: np.ndarray
    half_angles: np.ndarray
    tail_norms: np.ndarray
    shortest: np.ndarray
    first_id_ranks: np.ndarray
    heads: np.ndarray
    padding: np.ndarray
    longest: float


class Hits(NamedTuple):
    """Matches that met a score threshold: the query's row in its batch, the match id, score and cell probe rank."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    probes: np.ndarray


class QueryBatch(NamedTuple):
    """A batch of queries within a shard.

    ``depths`` are the numbers of matches to return. ``floors`` are score thresholds that rise as matches are found.
    """

    vectors: np.ndarray
    norms: np.ndarray
    depths: np.ndarray
    floors: np.ndarray
    slack: np.ndarray


class Cones:
    """Groups of indexed vectors, each with a bounding cone and a norm range that bound its scores."""

    def __init__(self, groups: list[np.ndarray]):
        self.groups = groups
        unit_groups = [
            normalize_rows(group["vector"].astype(np.float64)) for group in groups
        ]
        self.axes = normalize_rows(
            np.array([group.sum(axis=0) for group in unit_groups])
        )
        cosines = [
            (group @ axis).min(where=group.any(axis=1), initial=1)
            for group, axis in zip(unit_groups, self.axes)
        ]
        self._half_angles = _half_angles(np.array(cosines))[:, None]
        self._lengths = np.array(
            [[group["norm"].min(), group["norm"].max()] for group in groups]
        )

    def reach(self, unit_queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of a unit-norm member, for each group and query."""
        return norms * _cosine_upper_bounds(
            self.axes @ unit_queries.T, self._half_angles
        )

    def bounds(self, unit_queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of any member, for each group and query."""
        unit_bounds = self.reach(unit_queries, norms)
        return np.maximum(
            unit_bounds * self._lengths[:, :1], unit_bounds * self._lengths[:, 1:]
        )


@dataclass
class NormBand:
    """Vectors of similar norm, in descending norm order. Leaves are built lazily, when a query first needs them."""

    members: np.ndarray

    @cached_property
    def leaves(self) -> Cones:
        """The members, partitioned into small groups of similar direction."""
        unit_vectors = normalize_rows(self.members["vector"].astype(np.float64))
        return Cones(
            [self.members[indices] for indices in kd_partition(unit_vectors, LEAF_SIZE)]
        )


class CellSegment:
    """An in-memory cell, or part of a large one, identified by the ``lane`` column.

    Holds the bounding cone and the members, split into progressively larger bands of descending norm.
    """

    def __init__(self, members: np.ndarray):
        members = (
            as_raw_records(members)
            .take(np.lexsort((members["n_copies"], -members["norm"])))
            .view(members.dtype)
        )
        self.cone = Cones([members])
        self.shortest = members["norm"][-1]
        self.bands = []
        while len(members):
            size = max(
                FIRST_BAND << len(self.bands),
                np.sum(members["norm"] >= BAND_SHARE * members["norm"][0]),
            )
            self.bands.append(NormBand(members[:size]))
            members = members[size:]


class SearchStats(NamedTuple):
    """Accumulators that track the cost of a search."""

    vectors_loaded: Accumulator
    pairs_scored: Accumulator


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_spherical_kmeans(
    sample: np.ndarray, n_axes: int, n_iterations: int = 5
) -> np.ndarray:
    """Fit spherical k-means to a shuffled sample of non-zero vectors and return the centroids as cell axes."""
    points = normalize_rows(sample)
    axes = points[:n_axes]
    for _ in range(n_iterations):
        cluster_sums = axes.copy()
        np.add.at(cluster_sums, _nearest_axis(points, axes), points)
        axes = normalize_rows(cluster_sums)
    return axes


def kd_partition(points: np.ndarray, leaf_size: int) -> Iterator[np.ndarray]:
    """Yield row indices in groups of at most ``leaf_size``, using median splits on the highest-variance dimension."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= leaf_size:
            yield rows
        else:
            split_values = points[rows, points[rows].var(axis=0).argmax()]
            stack += np.array_split(rows[np.argsort(split_values, kind="stable")], 2)[
                ::-1
            ]


def keep_contenders(
    queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune vectors that score below the task's running top ``k`` for every query, allowing for rounding error."""
    top_scores = np.empty((len(queries), 0))
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    for batch in filter(len, batches):
        vectors = to_matrix(batch["features"])
        scores = queries @ vectors.T
        tolerance = SCORE_TOLERANCE * norms * np.linalg.norm(vectors, axis=1)
        top_scores = np.hstack([top_scores, scores - tolerance])
        if top_scores.shape[1] > k:
            top_scores = np.partition(top_scores, -k, axis=1)[:, -k:]
        yield batch.filter(
            (scores + tolerance >= top_scores.min(axis=1, keepdims=True)).any(axis=0)
        )


def assign_cells(
    axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each vector's nearest ``cell`` and its ``norm`` as columns."""
    for batch in batches:
        vectors = to_matrix(batch["features"])
        cells = _nearest_axis(vectors, axes)
        norms = np.linalg.norm(vectors, axis=1)
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "norm", pa.array(norms)
        )


def pack_blocks(
    layout: RecordLayout,
    axes: np.ndarray,
    max_copies: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack vectors sorted by cell and descending norm into one row per cell and batch.

    Duplicate vectors must be sorted by ascending id. Each row keeps only the first ``max_copies`` of them.
    """
    for batch in batches:
        cells = batch["cell"].to_numpy()
        vectors = to_matrix(batch["features"])
        members = np.empty(len(cells), layout.member)
        members["id"], members["norm"], members["vector"] = (
            batch["id"],
            batch["norm"],
            vectors,
        )
        members["n_copies"] = positions_in_runs(
            np.cumsum(np.diff(vectors, axis=0, prepend=0).any(axis=1))
        )
        if max_copies:
            keep_mask = members["n_copies"] < max_copies
            cells, vectors, members = (
                cells[keep_mask],
                vectors[keep_mask],
                members[keep_mask],
            )
        cosines = np.where(
            members["norm"] > 0, (normalize_rows(vectors) * axes[cells]).sum(axis=1), 1
        )
        starts, sizes = find_runs(cells)
        yield pa.record_batch(
            {
                "cell": cells[starts],
                "size": sizes,
                "members": pack_records(members, starts),
                "head": [
                    block[:HEAD_SIZE].tobytes()
                    for block in np.split(members, starts[1:])
                ],
                "longest": members["norm"][starts],
                "shortest": np.minimum.reduceat(members["norm"], starts),
                "cosine": np.minimum.reduceat(cosines, starts),
                "first_id": np.minimum.reduceat(members["id"], starts),
            }
        )


def summarize_cells(layout: RecordLayout, axes: np.ndarray, summary: pa.Table) -> Cells:
    """Build ``Cells`` from the output of ``pack_blocks``, aggregated per cell.

    ``head`` comes from the cell's highest-norm block, and ``runner_up`` is the maximum norm in its other blocks.
    """
    heads = [np.frombuffer(head, layout.member) for head in summary["head"].to_pylist()]
    cell_ids = summary["cell"].to_numpy()
    positions = np.arange(HEAD_SIZE)
    padded_heads = np.stack(
        [head["vector"][positions % len(head)] for head in heads], axis=1
    )
    return Cells(
        numbers=cell_ids,
        axes=axes[cell_ids],
        half_angles=_half_angles(summary["cosine"].to_numpy()),
        tail_norms=np.maximum(
            [head["norm"][-1] for head in heads], summary["runner_up"]
        ),
        shortest=summary["shortest"].to_numpy(),
        first_id_ranks=summary["first_id"].to_numpy().argsort().argsort(),
        heads=np.ascontiguousarray(
            padded_heads.reshape(-1, layout.length).T, np.float64
        ),
        padding=np.array(
            [np.where(positions < len(head), 0, -np.inf) for head in heads]
        ),
        longest=max(head["norm"][0] for head in heads),
    )


def plan_visits(
    cells: Cells,
    shards: list[np.ndarray],
    probes: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each query to every shard that could contain one of its top matches.

    A visit is a query sent to one shard, along with the segments to search there. Each entry of ``shards``
    maps that shard's segments to their cell indices in ``cells``.
    """
    step = max(1, SCORES_PER_STEP // cells.padding.size)
    for batch in filter(len, batches):
        plans = [
            _plan_visits(cells, probes, batch.slice(start, step))
            for start in range(0, batch.num_rows, step)
        ]
        thresholds, probe_ranks = map(np.concatenate, zip(*plans))
        queries = pa.table(batch).append_column("floor", pa.array(thresholds))
        for shard, cell_indices in enumerate(shards):
            rows, segment_ids = _nonzero_indices(
                probe_ranks.take(cell_indices, axis=1) >= 0
            )
            if len(rows):
                starts, _ = find_runs(rows)
                visits = queries.take(rows[starts])
                offsets = np.append(starts, len(rows)).astype(np.int32)
                for name, values in {
                    "lanes": segment_ids.astype(np.int32),
                    "probes": probe_ranks[rows, cell_indices[segment_ids]],
                }.items():
                    visits = visits.append_column(
                        name, pa.ListArray.from_arrays(offsets, values)
                    )
                yield pa.record_batch(
                    {"shard": [shard], "visits": [compress_table(visits)]}
                )


def score_visits(
    layout: RecordLayout,
    longest: float,
    work: SearchStats,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each routed query's top matches in a shard. The shard's segments must directly precede a tile's visits."""
    columns = ("part", "lane", "members", "visits")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    for _, part_rows in groupby(rows, key=lambda row: row[0]):
        segments = {}
        for segment_id, group in groupby(part_rows, key=lambda row: row[1]):
            if segment_id is not None:
                members = np.frombuffer(
                    b"".join(row[2] for row in group), layout.member
                )
                segments[segment_id] = CellSegment(members)
                work.vectors_loaded.add(len(members))
            elif segments:
                yield from (
                    _search_shard(visits, segments, longest, work)
                    for visits in _coalesce_visits(row[3] for row in group)
                )


def send_by_query(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows by query id into compressed blocks, so each query's matches are ranked together."""
    for table in coalesce_batches(batches, SCORES_PER_STEP):
        yield pack_by_block(table, hash_to_blocks(table["id"].to_numpy(), n_blocks))


def rank_matches(k: int, block: pa.Table) -> pa.Table:
    """Merge per-shard results for a block of queries into top-``k`` lists, dropping excluded pairs."""
    match_payloads, excluded_payloads = (
        block["rows"].filter(pc.equal(block["is_excluded"], flag)).to_pylist()
        for flag in (False, True)
    )
    matches = decompress_tables(match_payloads) if match_payloads else EMPTY_MATCHES
    excluded = (
        decompress_tables(excluded_payloads) if excluded_payloads else EMPTY_MATCHES
    )
    if excluded_payloads:
        matches = matches.join(
            excluded, ["id", "match_id"], join_type="left anti", use_threads=False
        )
    ids, scores, match_ids = (
        matches[name].to_numpy() for name in ("id", "score", "match_id")
    )
    order = _argsort_hits(np.unique(ids, return_inverse=True)[1], scores, match_ids)
    positions = positions_in_runs(ids[order])
    excluded_query_ids = np.sort(excluded["id"].to_numpy())
    top_k = order[positions < k]
    ranks = positions[positions < k].astype(np.int32) + 1
    n_excluded = np.searchsorted(
        excluded_query_ids, ids[top_k], "right"
    ) - np.searchsorted(excluded_query_ids, ids[top_k])
    return (
        matches.take(top_k)
        .append_column("rank", pa.array(ranks))
        .append_column("n_excluded", pa.array(n_excluded))
    )


def _coalesce_visits(payloads: Iterable[bytes]) -> Iterator[pa.Table]:
    """Coalesce small compressed visit batches into larger tables, budgeting memory for their matches."""
    buffer, n_values = [], 0
    for payload in payloads:
        buffer.append(decompress_tables([payload]))
        n_values += buffer[-1].nbytes // 8 + pc.sum(buffer[-1]["depth"]).as_py()
        if n_values >= SCORES_PER_STEP:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, n_values = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _half_angles(cosines: np.ndarray) -> np.ndarray:
    return np.minimum(np.arccos(np.clip(cosines, -1, 1)) + ANGLE_TOLERANCE, np.pi)


def _nearest_axis(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, 1 + len(vectors) * len(axes) // SCORES_PER_STEP)
    return np.concatenate([(chunk @ axes.T).argmax(axis=1) for chunk in chunks])


def _plan_visits(
    cells: Cells, probes: int | None, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's score threshold and its probe rank for every cell, with -1 for pruned cells."""
    vectors = to_matrix(queries["features"])
    depths = queries["depth"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    tolerance = SCORE_TOLERANCE * norms * cells.longest
    max_head_scores, kth_scores = _score_heads(cells, vectors, depths)
    thresholds = kth_scores - tolerance
    unit_bounds = norms[:, None] * _cosine_upper_bounds(
        normalize_rows(vectors) @ cells.axes.T, cells.half_angles
    )
    upper_bounds = np.maximum(
        max_head_scores,
        unit_bounds * np.where(unit_bounds > 0, cells.tail_norms, cells.shortest),
    )
    is_candidate = upper_bounds >= thresholds[:, None]
    # A zero query scores the same against every vector, so only the smallest ids can appear in its results.
    is_candidate[norms == 0] = cells.first_id_ranks < depths[norms == 0, None]
    probe_ranks = np.int16(0)
    if probes is not None:
        # Cells whose head meets the threshold get rank 0 and can fill the results alone; the rest rank by head score.
        probe_ranks = np.where(
            max_head_scores >= thresholds[:, None],
            0,
            (-max_head_scores).argsort().argsort() + 1,
        )
        is_candidate &= probe_ranks <= probes
    return thresholds, np.where(is_candidate, probe_ranks, -1).astype(
        np.int16, copy=False
    )


def _score_heads(
    cells: Cells, vectors: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's maximum score per cell head, and its k-th best score across all heads, with k its depth.

    The top k scores always lie in the k best heads, so only those heads are ranked.
    """
    scores = (vectors @ cells.heads).reshape(len(vectors), HEAD_SIZE, -1)
    max_scores = scores.max(axis=1)
    n_top = min(depths.max(), len(cells.numbers))
    top_cells = np.argpartition(max_scores, -n_top, axis=1)[:, -n_top:]
    candidate_scores = (
        scores[np.arange(len(vectors))[:, None], :, top_cells]
        + cells.padding[top_cells]
    )
    return max_scores, _nth_largest(candidate_scores.reshape(len(vectors), -1), depths)


def _cosine_upper_bounds(cosines: np.ndarray, half_angles: np.ndarray) -> np.ndarray:
    """Return the maximum cosine between a query and any direction in a cone, given its cosine to the cone's axis."""
    sines = np.sqrt(np.maximum(1 - cosines**2, 0))
    return np.where(
        cosines >= np.cos(half_angles),
        1,
        cosines * np.cos(half_angles) + sines * np.sin(half_angles),
    )


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _nth_largest(scores: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the ``n[i]``-th largest value of each row ``i``, or negative infinity if the row has fewer values."""
    n_top = min(n.max(), scores.shape[1])
    top_scores = np.sort(np.partition(scores, -n_top, axis=1)[:, -n_top:], axis=1)
    return np.where(
        n <= n_top, top_scores[np.arange(len(n)), -np.minimum(n, n_top)], -np.inf
    )


def _search_shard(
    visits: pa.Table,
    segments: dict[int, CellSegment],
    longest: float,
    work: SearchStats,
) -> pa.RecordBatch:
    """Search a shard, starting with each query's nearest segment because that raises its threshold the most."""
    vectors = to_matrix(visits["features"])
    rows = pc.list_parent_indices(visits["lanes"]).to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    thresholds = visits["floor"].to_numpy().copy()
    queries = QueryBatch(
        vectors,
        norms,
        visits["depth"].to_numpy(),
        thresholds,
        SCORE_TOLERANCE * norms * longest,
    )
    segment_ids, probes = (
        pc.list_flatten(visits[name]).to_numpy() for name in ("lanes", "probes")
    )
    nearest = np.array([*segments])[
        _nearest_axis(
            vectors, np.vstack([segment.cone.axes for segment in segments.values()])
        )
    ]
    sort_keys = segment_ids + (segment_ids.max() + 1) * (segment_ids != nearest[rows])
    order = np.argsort(sort_keys, kind="stable")
    hits = []
    n_buffered = 0
    for indices in np.split(
        order,
        np.flatnonzero(positions_in_runs(sort_keys[order]) % VISITS_PER_STEP == 0)[1:],
    ):
        # Blocks are hash-partitioned across a cell's segments, so a segment may be empty.
        if segment := segments.get(segment_ids[indices[0]]):
            hits.append(
                _search_segment(queries, rows[indices], probes[indices], segment, work)
            )
            n_buffered += len(hits[-1].rows)
        if n_buffered > SCORES_PER_STEP:
            hits = [_keep_top_hits(hits, queries)]
            n_buffered = 0
    rows, ids, scores, probes = _keep_top_hits(hits, queries)
    return pa.record_batch(
        {
            "id": visits["id"].to_numpy()[rows],
            "match_id": ids,
            "score": scores,
            "probe": probes,
        }
    )


def _search_segment(
    queries: QueryBatch,
    rows: np.ndarray,
    probes: np.ndarray,
    segment: CellSegment,
    work: SearchStats,
) -> Hits:
    """Scan a segment in descending norm order, stopping early once no query in ``rows`` can improve its results."""
    vectors = queries.vectors[rows]
    norms = queries.norms[rows]
    depths = queries.depths[rows]
    unit_queries = normalize_rows(vectors)
    thresholds = queries.floors[rows]
    (unit_bounds,), hits, n_retained, n_new = (
        segment.cone.reach(unit_queries, norms),
        [],
        0,
        0,
    )
    for band in segment.bands:
        remaining = np.flatnonzero(
            np.maximum(
                unit_bounds * band.members["norm"][0], unit_bounds * segment.shortest
            )
            >= thresholds
        )
        if not len(remaining):
            break
        for members, bounds in zip(
            band.leaves.groups,
            band.leaves.bounds(unit_queries[remaining], norms[remaining]),
        ):
            active = remaining[bounds >= thresholds[remaining]]
            if members["n_copies"].any():
                active = active[depths[active] > members["n_copies"].min()]
                members = members[members["n_copies"] < depths[active].max(initial=0)]
            if not len(active):
                continue
            work.pairs_scored.add(len(active) * len(members))
            hit_rows, ids, scores = _find_hits(
                vectors.take(active, axis=0), thresholds[active], members
            )
            hits.append(
                Hits(rows[active[hit_rows]], ids, scores, probes[active[hit_rows]])
            )
            n_new += len(ids)
            if n_new > n_retained + len(rows):
                hits = [_keep_top_hits(hits, queries)]
                thresholds = queries.floors[rows]
                n_retained = len(hits[0].rows)
                n_new = 0
    return _keep_top_hits(hits, queries)


def _find_hits(
    queries: np.ndarray, thresholds: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = members["vector"].astype(np.float64)
    member_rows, query_rows = _nonzero_indices(vectors @ queries.T >= thresholds)
    # Rounding in a matrix product depends on a vector's position in the matrix. Rescore each hit individually
    # so that identical vectors tie exactly.
    return (
        query_rows,
        members["id"][member_rows],
        (queries.take(query_rows, axis=0) * vectors.take(member_rows, axis=0)).sum(
            axis=1
        ),
    )


def _keep_top_hits(hits: list[Hits], queries: QueryBatch) -> Hits:
    """Keep each query's top ``depth`` hits. Once it has that many, raise its threshold in place to the lowest score."""
    empty_hits = Hits(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int32)
    )
    rows, ids, scores, probes = map(np.concatenate, zip(empty_hits, *hits))
    candidates = np.flatnonzero(scores >= queries.floors[rows])
    order = candidates[
        _argsort_hits(rows[candidates], scores[candidates], ids[candidates])
    ]
    remaining_slots = queries.depths[rows[order]] - positions_in_runs(rows[order])
    kth = order[remaining_slots == 1]
    top_k = order[remaining_slots > 0]
    queries.floors[rows[kth]] = np.maximum(
        queries.floors[rows[kth]], scores[kth] - queries.slack[rows[kth]]
    )
    return Hits(rows[top_k], ids[top_k], scores[top_k], probes[top_k])


def _argsort_hits(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort by row, descending score and id. Only ties use the slower multi-key sort."""
    keys = rows * len(rows) + np.unique(-scores, return_inverse=True)[1]
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    is_tied = np.repeat(run_lengths > 1, run_lengths)
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((ids[tied], keys[tied]))]
    return order
