"""Brute-force checks of item neighbors, similar users, the k-core, connected components and singular values."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from earshot.models.popularity import PopularityModel
from earshot.operators import graph
from earshot.operators.neighbors import item_neighbors, recommend_from_neighbors
from earshot.operators.similar_users import similar_users
from earshot.operators.spectrum import singular_values
from earshot.plans import structure
from earshot.session import GROUP_LIMIT_SETTING
from tests.dense import weight_matrix
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    sum_shuffle_metric,
)


def make_links_df(spark, links):
    return spark.createDataFrame(
        sorted(links), "user_id long, item_id long"
    ).repartition(4)


def random_links(n_users, n_items, n_links, seed=0):
    rng = random.Random(seed)
    return {(rng.randrange(n_users), rng.randrange(n_items)) for _ in range(n_links)}


def complete_bipartite_links(users, items):
    return {(user, item) for user in users for item in items}


def build_adjacency_sets(links, key_index):
    adjacency = defaultdict(set)
    for link in links:
        adjacency[link[key_index]].add(link[1 - key_index])
    return adjacency


def sample_links(data_dir):
    return set(
        connect_duckdb(data_dir)
        .sql("SELECT user_id, artist_id FROM clean_rows")
        .fetchall()
    )


def degrees(links):
    return Counter(
        node for user, item in links for node in (("user", user), ("item", item))
    )


@pytest.mark.parametrize(
    ("max_light", "min_shared"),
    [(0, 3), (12, 3), (40, 3), (1_000, 3), (12, 1), (12, 5)],
)
@pytest.mark.usefixtures("either_grouping")
def test_item_neighbors_are_exact_for_any_heavy_user_threshold(
    spark, max_light, min_shared
):
    links = (
        random_links(60, 45, 650)
        | complete_bipartite_links([100, 101, 102], range(90))
        | complete_bipartite_links([103], range(30, 100))
    )
    users_by_item = build_adjacency_sets(links, 1)
    expected = []
    for item, item_users in users_by_item.items():
        shared_counts = {
            other: len(item_users & users)
            for other, users in users_by_item.items()
            if other != item
        }
        ranking = sorted(
            (-Fraction(n * n, len(users_by_item[other])), other)
            for other, n in shared_counts.items()
            if n >= min_shared
        )
        for rank, (_, other) in enumerate(ranking[:10], start=1):
            expected.append(
                (
                    item,
                    rank,
                    other,
                    shared_counts[other],
                    shared_counts[other]
                    / math.sqrt(len(item_users) * len(users_by_item[other])),
                )
            )
    assert_same_rows(
        collect_sorted_rows(
            item_neighbors(make_links_df(spark, links), 10, min_shared, max_light)
        ),
        expected,
    )


def test_item_neighbors_shuffles_under_8_bytes_per_cooccurrence(spark):
    links_df = spark.range(100).selectExpr(
        "id AS user_id", "explode(sequence(1L, 200L)) AS item_id"
    )
    assert sum_shuffle_metric(item_neighbors(links_df)) < 8 * 100 * math.comb(200, 2)


def test_candidates_are_shuffled_only_for_hot_users(spark, configure):
    links_df = make_links_df(spark, random_links(50, 2_000, 500))
    item_pairs_df = spark.range(2_000).selectExpr(
        "id AS item_id", "explode(sequence(id + 1, id + 10)) AS neighbor_id"
    )
    neighbors_df = item_pairs_df.selectExpr(
        "*", "1 / (neighbor_id - item_id) AS similarity"
    )
    recs_df = recommend_from_neighbors(links_df, neighbors_df)
    assert sum_shuffle_metric(recs_df, "shuffleRecordsWritten") <= 2 * 500 + 2_000
    configure({GROUP_LIMIT_SETTING: "10"})
    assert_same_rows(
        collect_sorted_rows(recommend_from_neighbors(links_df, neighbors_df)),
        collect_sorted_rows(recs_df),
    )


def test_heavy_users_are_not_exploded_into_item_pairs(spark):
    links_df = spark.range(50_000).selectExpr(
        "explode(sequence(1L, 4L)) AS user_id", "id AS item_id"
    )
    neighbors_df = item_neighbors(links_df)
    assert collect_sorted_rows(
        neighbors_df.filter("item_id > 10").groupBy("neighbor_id", "n_shared").count()
    ) == [(item, 4, 49_989) for item in range(10)]


@pytest.mark.usefixtures("either_grouping")
def test_popularity_model_recommends_to_users_who_have_seen_all_top_items(spark):
    links = (
        complete_bipartite_links([1], range(400))
        | complete_bipartite_links([2], range(395))
        | complete_bipartite_links([3], set(range(300)) - {5})
        | {(4, 0)}
    )
    baseline = PopularityModel.from_totals(
        spark.range(400).selectExpr("id AS item_id", "1000 - id div 2 AS weight")
    )
    expected = [
        (user, rank, item)
        for user, seen in build_adjacency_sets(links, 0).items()
        for rank, item in enumerate(sorted(set(range(400)) - seen)[:10], start=1)
    ]
    assert collect_sorted_rows(
        baseline.recommend_unseen(make_links_df(spark, links)).drop("score")
    ) == sorted(expected)


def assert_similar_users(actual, links, threshold=0.5, min_items=10):
    item_sets = {
        user: items
        for user, items in build_adjacency_sets(links, 0).items()
        if len(items) >= min_items
    }
    overlaps = (
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in combinations(sorted(item_sets), 2)
    )
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared / n_union >= threshold
    ]
    assert sorted(actual) == expected


@pytest.mark.usefixtures("either_grouping")
def test_similar_users_finds_exact_and_near_duplicates(spark):
    duplicate_links = complete_bipartite_links(
        range(100, 140), range(12)
    ) | complete_bipartite_links(range(140, 160), range(2, 15))
    sliding_window_links = {
        (200 + user, 500 + user + offset) for user in range(80) for offset in range(12)
    }
    short_history_links = complete_bipartite_links([300, 301], range(9))
    links = (
        random_links(50, 40, 700)
        | duplicate_links
        | sliding_window_links
        | short_history_links
    )
    assert_similar_users(
        collect_sorted_rows(similar_users(make_links_df(spark, links))), links
    )


def test_similar_users_matches_brute_force_on_sample_tables(spark, small_dir):
    assert_similar_users(
        collect_sorted_rows(structure.approx_similar_users(spark, small_dir)),
        sample_links(small_dir),
    )


@pytest.mark.parametrize("threshold", [0.3, 2 / 3])
def test_similar_users_has_full_recall_for_small_sets_at_jaccard_threshold(
    spark, threshold
):
    links = random_links(120, 12, 600)
    assert_similar_users(
        collect_sorted_rows(
            similar_users(make_links_df(spark, links), threshold, min_items=1)
        ),
        links,
        threshold,
        min_items=1,
    )


GRAPHS = {
    "sparse": random_links(300, 300, 420),
    "near the limit": random_links(120, 120, 900),
    "a long band that unravels": complete_bipartite_links(range(-6, 1), range(-6, 1))
    | {(n, n + offset) for n in range(400) for offset in range(5)},
    "a chain in id order": {(n, n + offset) for n in range(3_000) for offset in (0, 1)},
    "extreme ids": complete_bipartite_links(
        [-(2**63), 2**63 - 1, 1, 2, 3], [-(2**63), 2**63 - 1, 1, 2, 4]
    )
    | {(4, 3)},
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_k_core_matches_iterative_pruning(spark, shape):
    assert collect_sorted_rows(
        graph.k_core(make_links_df(spark, GRAPHS[shape]))
    ) == pruned(GRAPHS[shape])


def pruned(links):
    core_links, initial_degrees = links, degrees(links)
    while min((core_degrees := degrees(core_links)).values(), default=5) < 5:
        core_links = {
            (user, item)
            for user, item in core_links
            if min(core_degrees["user", user], core_degrees["item", item]) >= 5
        }
    return sorted(
        (*node, initial_degrees[node], degree) for node, degree in core_degrees.items()
    )


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_breadth_first_search(spark, configure, shape):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(
        graph.connected_components(make_links_df(spark, GRAPHS[shape]))
    ) == searched(GRAPHS[shape])


def test_k_core_and_components_match_reference_on_sample_tables(spark, small_dir):
    for job, reference_fn in (
        (structure.dense_core, pruned),
        (structure.listening_components, searched),
    ):
        actual = collect_sorted_rows(
            job(spark, small_dir).replace("artist", "item", "kind")
        )
        assert actual == reference_fn(sample_links(small_dir)) != []


def searched(links):
    items_by_user = build_adjacency_sets(links, 0)
    users_by_item = build_adjacency_sets(links, 1)
    expected = []
    while items_by_user:
        users, items, frontier = set(), set(), {min(items_by_user)}
        while frontier:
            users |= frontier
            reached_items = set().union(*map(items_by_user.pop, frontier))
            items |= reached_items
            frontier = set().union(*map(users_by_item.get, reached_items)) - users
        nodes = [
            *(("user", user) for user in users),
            *(("item", item) for item in items),
        ]
        summary = (min(users), len(users), len(items))
        expected += [(*node, *summary) for node in nodes]
    return sorted(expected)


MATRICES = {
    "flat spectrum": random_links(1_500, 1_200, 9_000),
    "one value repeated": {(n, n) for n in range(200)},
    "rank two": complete_bipartite_links(range(90), range(80))
    | complete_bipartite_links(range(90, 95), range(80, 300)),
    "a single link": {(1, 1)},
}


def assert_spectrum(result_df, links):
    matrix = weight_matrix(
        [(*link, 1) for link in links],
        build_adjacency_sets(links, 0),
        build_adjacency_sets(links, 1),
    )
    values = np.linalg.svd(matrix, compute_uv=False)[:50]
    values = values[values >= values[0] / 1_000]
    assert_same_rows(
        collect_sorted_rows(result_df),
        list(zip(range(1, 51), values, np.cumsum(values**2) / len(links))),
        0.005,
    )


@pytest.mark.parametrize("shape", MATRICES)
def test_singular_values_match_dense_svd(spark, shape):
    assert_spectrum(
        singular_values(make_links_df(spark, MATRICES[shape])), MATRICES[shape]
    )


def test_singular_values_match_dense_svd_when_hot_keys_are_split(
    spark, small_dir, configure
):
    configure({GROUP_LIMIT_SETTING: "45"})
    assert_spectrum(
        structure.matrix_spectrum(spark, small_dir), sample_links(small_dir)
    )


def test_singular_values_are_accurate_down_to_a_thousandth_of_the_largest(spark):
    heavy_user_df = spark.range(1_500_000).selectExpr(
        "-1L AS user_id", "-1 - id AS item_id"
    )
    light_users_df = make_links_df(
        spark, {(user, 100 * user + n) for user in range(1, 9) for n in range(user)}
    )
    values = [
        row.singular_value
        for row in singular_values(heavy_user_df.union(light_users_df), k=10).collect()
    ]
    assert values == pytest.approx(np.sqrt([1_500_000, 8, 7, 6, 5, 4, 3, 2]), rel=0.005)
