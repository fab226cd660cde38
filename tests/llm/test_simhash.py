"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import re
from collections import Counter
from random import Random

import pytest
import xxhash

from earshot.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from earshot.session import GROUP_LIMIT_SETTING
from tests.llm.corpus import collect_row_counts, edge_case_rows, generate_text, table

BASE_TEXT = generate_text("story", 900)
ROWS = [
    *edge_case_rows(70_000),
    *((n, generate_text(n)) for n in range(20)),
    *((100 + n, BASE_TEXT) for n in range(30)),
    *((200 + n, f"{BASE_TEXT} {generate_text(n, 1 + n % 3)}") for n in range(30)),
    (300, "Three  SHORT\twords"),
    (301, "three short words"),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    values = {value for _, value in fingerprints}
    components = reference_connected_components(
        values, brute_force_hamming_pairs(values, 4)
    )
    member_ids = {
        fp: [
            i for i, value in fingerprints if value in components[fp] and i is not None
        ]
        for fp in values
    }
    return [
        (doc_id, fp, min(member_ids[fp], default=None)) for doc_id, fp in fingerprints
    ]


def test_groups_match_brute_force_reference(spark, expected):
    actual = near_duplicate_groups(table(spark, ROWS)).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter(expected)
    assert len({value for _, value, group in actual if group == 100}) > 5


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, expected):
    docs = table(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "key") == Counter(
        (i, "extra") for i, _, group in set(expected) if i == group
    )


@pytest.mark.parametrize(
    "max_distance, group_limit", [(4, 100_000), (4, 150), (3, 100_000), (0, 100_000)]
)
def test_edges_preserve_components_for_sparse_dense_and_tiled_buckets(
    spark, configure, max_distance, group_limit
):
    configure({GROUP_LIMIT_SETTING: str(group_limit)})
    rng = Random(1)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    unsigned = {
        *centres,
        *(flip_random_bits(centre, 1 + n % 6) for n, centre in enumerate(centres)),
    }
    unsigned |= {flip_random_bits(centres[0], 6, bit_width=21) for _ in range(300)}
    values = [value - 2**64 * (value >> 63) for value in unsigned]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(values), "fingerprint long"), max_distance
    ).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, brute_force_hamming_pairs(values, max_distance)
    )
