"""Best-fit bin packing of pieces into fixed-length sequences, using bulk-synchronous steps.

Each step range-partitions and sorts the unplaced pieces together with the gaps (free space in sequences),
by descending size. In that order, each piece takes the smallest gap that fits and is not already taken by
a higher-ranked piece. This is equivalent to bracket matching, with gaps as opening and pieces as closing
brackets, so one prefix sum finds all matches. Each gap is then reduced by the size of its assigned pieces,
and the step repeats. Pieces and gaps stay in DataFrames throughout.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earshot.llm.frames import row_struct
from earshot.sources.scratch import release, settled

SORT_COLUMNS = ("rank_size", "is_piece", "draw", "number")

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
ROW_BITS = 33


def pack_best_fit(
    pieces: DataFrame, capacity: int, *, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by ``length`` into few sequences, adding ``sequence_id`` and ``offset`` (contiguous from 0).

    No sequence exceeds ``capacity``, and new sequences are opened only when a lower bound requires them.
    Ties in length are broken by a hash of ``key``; rows that also tie on the hash are all kept, in arbitrary
    order. A length that is null or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are overwritten.

    The packing steps process only sizes. Other columns, such as token ids, are materialized once and joined back.
    """
    length_error = raise_error(
        lit(f"A piece's length must lie between 1 and {capacity}")
    )
    numbered = settled(
        pieces.select(
            row_struct(pieces, "sequence_id", "offset").alias("row"),
            lit(True).alias("is_piece"),
            when(F.col("length").between(1, capacity), F.col("length"))
            .otherwise(length_error)
            .cast("long")
            .alias("size"),
            xxhash64(*key).alias("draw"),
            monotonically_increasing_id().alias("number"),
            *(lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
        )
    )
    states, n_sequences = [numbered.drop("row")], 0
    while step := _plan_step(unplaced := states[-1].filter("offset IS NULL"), capacity):
        new_gaps = pieces.sparkSession.range(
            n_sequences, n_sequences + step.n_new
        ).selectExpr(
            "false AS is_piece",
            f"{capacity}L AS size",
            "id AS draw",
            "id AS sequence_id",
        )
        n_sequences += step.n_new
        active = unplaced.filter(F.col("size") >= step.smallest).unionByName(
            new_gaps, allowMissingColumns=True
        )
        ranked = (
            _split_gaps(active, step)
            .repartitionByRange(*SORT_COLUMNS)
            .sortWithinPartitions(*SORT_COLUMNS)
        )
        ranked = settled(ranked.withColumn("place", monotonically_increasing_id()))
        states.append(
            settled(
                _apply_placements(_match_pieces_to_gaps(ranked), capacity).select(
                    *states[0].columns
                )
            )
        )
        release(ranked)
    placed = reduce(lambda acc, df: acc.union(df), states).filter("offset IS NOT NULL")
    placements = placed.select("number", "sequence_id", "offset")
    return (
        numbered.select("number", "row")
        .join(placements, "number", "left")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of placed pieces into one row per sequence.

    Returns ``sequence_id, ids``, plus ``doc_ids, offsets`` for building attention masks.
    """
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate("members", lit(b""), lambda acc, member: concat(acc, member["ids"]))
    sequences = placed.groupBy("sequence_id").agg(members).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "members.doc_id AS doc_ids", "members.offset AS offsets"
    )


@dataclass(frozen=True)
class _PackingStep:
    """Plan for one step: min and max unplaced piece size, number of new sequences, and max pieces per gap."""

    smallest: int
    largest: int
    n_new: int
    max_takers: int


def _plan_step(unplaced: DataFrame, capacity: int) -> _PackingStep | None:
    """Plan the next step from the size histograms of pieces and gaps, or return None if all pieces are placed.

    At most two rows per unit of capacity are collected to the driver.
    """
    gap_counts, piece_counts = counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in unplaced.groupBy("is_piece", "size").count().collect():
        counts[int(is_piece), size] = count
    sizes = np.arange(capacity + 1)
    piece_sizes = np.flatnonzero(piece_counts).tolist()
    if not piece_sizes:
        return None
    n_gaps, n_pieces, excess = (
        np.cumsum(hist[::-1])[::-1]
        for hist in (gap_counts, piece_counts, (piece_counts - gap_counts) * sizes)
    )
    # Lower bound: pieces of at least a given size must fit, by volume and by count, in gaps of at least that size.
    count_bounds = (
        -((n_gaps[size::size].sum() - n_pieces[size]) // (capacity // size))
        for size in piece_sizes
    )
    n_new = int(max(0, -(-excess.max() // capacity), *count_bounds))
    gap_counts[capacity] += n_new
    max_pieces_per_gap = 1
    while (
        max_pieces_per_gap < capacity
        and gap_counts @ np.minimum(sizes // piece_sizes[-1], max_pieces_per_gap)
        < piece_counts.sum()
    ):
        max_pieces_per_gap *= 2
    return _PackingStep(piece_sizes[0], piece_sizes[-1], n_new, max_pieces_per_gap)


def _split_gaps(unplaced: DataFrame, step: _PackingStep) -> DataFrame:
    """Split each gap into one part per multiple of the largest piece, up to the step's limit, and add ``rank_size``.

    The first part gets the remainder. Without splitting, a sequence could gain only one piece per step.
    """
    n_parts = expr(
        f"IF(is_piece, 1, greatest(1, least(size div {step.largest}, {step.max_takers})))"
    )
    parts = unplaced.withColumn("part", explode(sequence(lit(1), n_parts)))
    size = when(
        F.col("part") == 1, F.col("size") - (n_parts - 1) * step.largest
    ).otherwise(step.largest)
    return parts.withColumns(
        {"rank_size": -size, "number": _if_piece(F.col("number"), F.col("part"))}
    )


def _match_pieces_to_gaps(ranked: DataFrame) -> DataFrame:
    """Set ``sequence_id`` on each matched piece, and add the free space of each row's sequence as ``room``."""
    sign = _if_piece(lit(-1), lit(1))
    with_partition_id = ranked.withColumn("slice", shiftright("place", ROW_BITS))
    # Compute the prefix sum offsets on the driver: one row per partition, size and row type (piece or gap).
    run_keys = ["slice", "rank_size", "is_piece"]
    totals = with_partition_id.groupBy(*run_keys).agg(
        F.min("place").alias("first"), F.sum(sign).alias("net")
    )
    totals = totals.toArrow().sort_by("first")
    net = totals["net"].to_numpy()
    prefix_sums = broadcast(
        ranked.sparkSession.createDataFrame(
            totals.append_column("carry", [np.cumsum(net) - net])
        )
    )
    level = (
        F.col("carry")
        + sign * (F.col("place") - F.col("first"))
        + _if_piece(lit(0), lit(1))
    )
    # Gaps and pieces alternate within a nesting level, so each window partition has at most two rows per size.
    level_window = Window.partitionBy("level").orderBy("place")
    gap_columns = {"sequence_id": F.col("sequence_id"), "room": F.col("size")}
    with_level = with_partition_id.join(prefix_sums, run_keys).withColumn(
        "level", level
    )
    return with_level.withColumns(
        {
            name: _if_piece(lag(col).over(level_window), col)
            for name, col in gap_columns.items()
        }
    )


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign matched pieces offsets after their sequence's existing contents, and reduce its gap by their size."""
    unmatched_key = when(F.col("sequence_id").isNull(), F.col("number"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_key).orderBy(
        desc("is_piece"), "place"
    )
    running_size = F.sum(_if_piece(F.col("size"), lit(0))).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = _if_piece(
        capacity - F.col("room") + running_size - F.col("size"), lit(None)
    )
    size = _if_piece(F.col("size"), F.col("size") - running_size)
    return matched.filter("part = 1").withColumns({"offset": offset, "size": size})


def _if_piece(piece_value: Column, gap_value: Column) -> Column:
    return when(F.col("is_piece"), piece_value).otherwise(gap_value)
