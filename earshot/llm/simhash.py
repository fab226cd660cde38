"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs in at most one bit. Each fingerprint is therefore indexed by its segments with one bit
masked out, so candidate pairs can be found with an equi-join (Zhang et al., "HmSearch", SSDBM 2013).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from earshot.functions.batches import find_runs
from earshot.llm.frames import unique_column_name, id_column, text_column
from earshot.llm.texts import encode_texts, mixed, make_text_udf
from earshot.operators.graph import component_labels, union_components
from earshot.operators.skew import hash_block_column, lookup_join, apply_per_block
from earshot.session import group_limit, shuffle_partitions
from earshot.sources.scratch import release, settled

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16

# Signature buckets with more fingerprints than this emit a spanning forest instead of all matching pairs.
MAX_JOINED_BUCKET = 16
FIRST_COMPARISONS = 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer, or zero if the text has no words.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, counting duplicates. A text with too few words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encode_texts(texts)],
            pa.int64(),
        )

    return make_text_udf(fingerprint_chunk, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, identifying each connected component by its smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts without words
    form one group. Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are null.
    """
    labeled_df = _label_documents(docs, shingle_words, max_distance)
    component_ids_df = labeled_df.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labeled_df, component_ids_df, "label", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group from ``near_duplicate_groups``.

    Ties on id are broken by a hash of the text, and exact duplicate rows are reduced to one.
    """
    labeled_df = _label_documents(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    canonical_keys_df = (
        labeled_df.groupBy("label")
        .agg(F.min(_row_key(col("digest"))).alias(key_col))
        .select(key_col)
    )
    keyed_df = docs.withColumn(
        key_col, _row_key(xxhash64(text_column()))
    ).dropDuplicates([key_col])
    return keyed_df.join(canonical_keys_df, key_col, "semi").drop(key_col)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return enough edges ``a, b`` within ``max_distance`` bits to give the same components as all such edges.

    ``fingerprints_df`` must have a ``fingerprint`` column of distinct values. It is scanned multiple times.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    # Repartition because tasks are sized by input bytes, and each 8-byte fingerprint explodes into 64 rows.
    repartitioned_df = fingerprints_df.repartition(
        shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    index_df = repartitioned_df.select(
        "fingerprint", explode(_signatures(max_distance)).alias("signature")
    )
    skewed_buckets_df = settled(
        index_df.groupBy("signature").count().filter(col("count") > MAX_JOINED_BUCKET)
    )
    unskewed_df = lookup_join(index_df, skewed_buckets_df, "signature", "anti")
    is_edge = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    # Size estimates also ignore the exploded rows, so force a sort-merge join to prevent a broadcast.
    left_df, right_df = (
        unskewed_df.withColumnRenamed("fingerprint", side).hint("merge")
        for side in "ab"
    )
    pairs_df = left_df.join(right_df, "signature").filter(is_edge).select("a", "b")
    return pairs_df.union(
        _link_skewed_buckets(index_df, skewed_buckets_df, max_distance)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _row_key(digest: Column) -> Column:
    return struct(
        col("doc_id").isNull().alias("has_no_id"), id_column(), digest.alias("digest")
    )


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id, digest, fingerprint, label`` per row. Fingerprints are deduplicated before the edge search."""
    digest = xxhash64(text_column()).alias("digest")
    fingerprints_df = settled(
        docs.select(
            id_column(),
            digest,
            fingerprint(text_column(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = settled(fingerprints_df.select("fingerprint").distinct())
    edges_df = settled(find_near_duplicate_edges(distinct_df, max_distance))
    labels_df = component_labels(edges_df).withColumnRenamed("node", "fingerprint")
    release(distinct_df, edges_df)
    return lookup_join(fingerprints_df, labels_df, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def _signatures(max_distance: int) -> Column:
    """Build one signature per bit by hashing its position together with the other bits of its segment."""
    n_segments = max_distance // 2 + 1
    variants = []
    for low, high in pairwise(
        FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
    ):
        for wildcard_bit in range(low, high):
            mask = ((1 << high) - (1 << low)) ^ (1 << wildcard_bit)
            signed_mask = lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast(
                "long"
            )
            variants.append(
                xxhash64(lit(wildcard_bit), col("fingerprint").bitwiseAND(signed_mask))
            )
    return array(*variants)


def _link_skewed_buckets(
    index_df: DataFrame, skewed_buckets_df: DataFrame, max_distance: int
) -> DataFrame:
    """Build spanning forests for skewed buckets. Those too large for one task are split into strips compared pairwise."""
    max_group_size = group_limit(index_df.sparkSession)
    bucket_sizes_df = skewed_buckets_df.withColumn(
        "n_strips", ceil(col("count") / max_group_size)
    )
    n_blocks = math.ceil(
        (bucket_sizes_df.agg(F.sum(col("count") * col("n_strips"))).first()[0] or 1)
        / max_group_size
    )
    replicated_df = lookup_join(index_df, bucket_sizes_df, "signature").select(
        "signature",
        "fingerprint",
        pmod(xxhash64("fingerprint"), col("n_strips")).alias("own"),
        explode(expr("sequence(0, n_strips - 1)")).alias("other"),
    )
    tile_key = xxhash64("signature", least("own", "other"), greatest("own", "other"))
    tiles_df = replicated_df.select(
        "fingerprint", tile_key.alias("tile"), hash_block_column(n_blocks, tile_key)
    )
    return apply_per_block(
        tiles_df, n_blocks, partial(_spanning_forest, max_distance), "a long, b long"
    )


def _spanning_forest(max_distance: int, tiles: pa.Table) -> pa.Table:
    """Connect the near-duplicate fingerprints within each tile, using at most one edge per fingerprint.

    Near duplicates match exactly on at least one of ``max_distance + 1`` bit masks, so only those pairs are compared.
    A first pass of a few comparisons per node merges most of a dense cluster, whose internal pairs are then skipped.
    """
    fingerprints, nodes = np.unique(
        tiles["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
    )
    masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    roots = np.arange(len(fingerprints))
    for n_comparisons, mask in product((FIRST_COMPARISONS, len(nodes)), masks):
        keys = mixed(tiles["tile"].to_numpy(), fingerprints[nodes] & np.uint64(mask))
        for a, b in islice(
            _unconnected_pairs(nodes, keys, roots[nodes]), n_comparisons
        ):
            is_edge = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            roots = union_components(roots, a[is_edge], b[is_edge])
    signed_fingerprints = fingerprints.view(np.int64)
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "a": signed_fingerprints[roots[has_parent]],
            "b": signed_fingerprints[has_parent],
        }
    )


def _unconnected_pairs(
    nodes: np.ndarray, keys: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs with equal keys and different roots, advancing one candidate per node each batch."""
    order = np.lexsort((roots, keys))
    nodes, (key_starts, key_sizes) = nodes[order], find_runs(keys[order])
    key_ends = np.repeat(key_starts + key_sizes, key_sizes)
    component_starts, component_sizes = find_runs(key_ends * len(nodes) + roots[order])
    left_indices = np.arange(len(nodes))
    right_indices = np.repeat(component_starts + component_sizes, component_sizes)
    while (has_candidate := right_indices < key_ends[left_indices]).any():
        left_indices = left_indices[has_candidate]
        right_indices = right_indices[has_candidate] + 1
        yield nodes[left_indices], nodes[right_indices - 1]
