"""K-core and connected components of the bipartite user-item graph.

Both algorithms iterate until convergence. In each iteration, every task converges locally on its own
partition of the links, so that a long path does not cost one Spark job per link.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, xxhash64

from earshot.functions.batches import coalesce_batches
from earshot.operators.cleaning import (
    PAIR_COLUMNS,
    select_members_by_kind,
    aggregate_by_member,
)
from earshot.operators.skew import lookup_join
from earshot.sources.scratch import materialize, release

LINKS_PER_STEP = 1_000_000


def k_core(links: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the nodes of the maximal subgraph with all degrees >= ``min_degree``, as ``kind, id, degree, core_degree``."""
    links = materialize(links.select(*PAIR_COLUMNS))
    initial_degrees = degrees = materialize(_degrees(links))
    while not degrees.filter(col("degree") < min_degree).isEmpty():
        # Only nodes near the threshold are likely to be removed along with those below it.
        low_degree_nodes = degrees.filter(col("degree") < 2 * min_degree)
        candidate_links = links
        for kind in ("user", "item"):
            side_degrees = select_members_by_kind(
                low_degree_nodes, kind
            ).withColumnRenamed("degree", f"{kind}_degree")
            candidate_links = lookup_join(
                candidate_links, side_degrees, f"{kind}_id", "left"
            )
        candidate_links = candidate_links.filter(
            "user_degree IS NOT NULL OR item_degree IS NOT NULL"
        ).hint("rebalance", "user_id")
        removed_nodes = materialize(
            candidate_links.mapInArrow(
                partial(_peel_low_degree_nodes, min_degree), "kind string, id long"
            )
        )
        remaining_links = links
        for kind in ("user", "item"):
            remaining_links = lookup_join(
                remaining_links,
                select_members_by_kind(removed_nodes, kind),
                f"{kind}_id",
                "anti",
            )
        to_release = (
            [links, removed_nodes]
            if degrees is initial_degrees
            else [links, removed_nodes, degrees]
        )
        links = materialize(remaining_links)
        degrees = materialize(_degrees(links))
        release(*to_release)
    return initial_degrees.join(
        degrees.withColumnRenamed("degree", "core_degree"), ["kind", "id"]
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each node with its ``component`` (the smallest user id in it) and the component's ``n_users, n_items``."""
    links = materialize(links.select(*PAIR_COLUMNS))
    # Represent each item by its smallest user id, which reduces the graph to user nodes only.
    representatives = materialize(
        aggregate_by_member(links, F.min("user_id").alias("node"))
    )
    edges = lookup_join(
        links, select_members_by_kind(representatives, "item"), "item_id"
    ).selectExpr("user_id AS a", "node AS b")
    members = materialize(
        _relabel_nodes(
            representatives.withColumn("label", col("node")),
            "label",
            component_labels(edges),
        )
    )
    component_stats = members.groupBy("label").agg(
        F.min("node").alias("component"),
        *(
            count_if(col("kind") == kind).alias(f"n_{kind}s")
            for kind in ("user", "item")
        ),
    )
    return lookup_join(members, component_stats, "label", "left").select(
        "kind", "id", "component", "n_users", "n_items"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` with one label per connected component, by contracting the edges ``a, b`` until none remain.

    Merge priorities are re-randomized in each iteration, so a roughly constant fraction of the nodes is eliminated
    regardless of id order, and the number of iterations is logarithmic in the size of the graph.
    """
    contractions, to_release = [], []
    for iteration in count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        release(*to_release)
        to_release = [edges]
        if edges.isEmpty():
            break
        hashed_edges = edges.select(
            "a",
            "b",
            *(
                xxhash64(lit(iteration), endpoint).alias(f"draw_{endpoint}")
                for endpoint in "ab"
            ),
        )
        local_labels = hashed_edges.mapInArrow(
            _label_local_components, "node long, label long, draw long"
        )
        contractions.append(
            materialize(
                local_labels.groupBy("node").agg(min_by("label", "draw").alias("label"))
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, "label", labels))
    return labels


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges ``a, b`` into the union-find ``roots`` and return the smallest node in each node's component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _degrees(links: DataFrame) -> DataFrame:
    return aggregate_by_member(links, F.count("*").alias("degree"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), column, "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash (``draw``) node reachable through this partition's edges."""
    for edges in coalesce_batches(batches, LINKS_PER_STEP):
        endpoints, hashes = (
            np.concatenate([edges[f"{prefix}a"], edges[f"{prefix}b"]])
            for prefix in ("", "draw_")
        )
        nodes, first_indices, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(hashes[first_indices])
        nodes, hashes, (a, b) = (
            nodes[order],
            hashes[first_indices][order],
            np.split(np.argsort(order)[inverse], 2),
        )
        roots = union_components(np.arange(len(nodes)), a, b)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "draw": hashes[roots]}
        )


def _peel_low_degree_nodes(
    min_degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes that drop below ``min_degree`` when peeling this partition's links. Null degrees count as infinite."""
    for links in coalesce_batches(batches, LINKS_PER_STEP):
        nodes_by_kind = {}
        for kind in ("user", "item"):
            ids, first_indices, inverse = np.unique(
                links[f"{kind}_id"], return_index=True, return_inverse=True
            )
            nodes_by_kind[kind] = (
                ids,
                inverse,
                links[f"{kind}_degree"].fill_null(2**62).to_numpy()[first_indices],
            )
        active_links = np.arange(links.num_rows)
        while True:
            is_removed = np.any(
                [
                    degrees[inverse[active_links]] < min_degree
                    for _, inverse, degrees in nodes_by_kind.values()
                ],
                axis=0,
            )
            if not is_removed.any():
                break
            for _, inverse, degrees in nodes_by_kind.values():
                np.subtract.at(degrees, inverse[active_links[is_removed]], 1)
            active_links = active_links[~is_removed]
        for kind, (ids, _, degrees) in nodes_by_kind.items():
            removed_ids = ids[degrees < min_degree]
            yield pa.record_batch(
                {"kind": pa.repeat(kind, len(removed_ids)), "id": removed_ids}
            )
