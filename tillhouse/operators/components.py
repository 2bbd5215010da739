"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the lowest-hash node among itself and its neighbours. This removes
a constant fraction of the nodes even from a long chain, so the iteration count is logarithmic and
the graph shrinks at every step. Nodes connected within one Arrow batch are also treated as
neighbours, which avoids a long tail of iterations over a tiny graph.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import hash_prefixed_keys
from tillhouse.operators.lookup import Lookup
from tillhouse.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component `label`, given undirected edges (`node`, `other`).

    Node IDs are strings or numbers. Each component is labelled with an arbitrary member's ID.
    """
    contractions = []
    for seed in itertools.count():
        edges = written(_deduplicate_links(edges))
        if edges.isEmpty():
            break
        mapping = Lookup(_label_by_min_neighbour(edges, seed), "node")
        contractions.append(mapping)
        other_nodes = edges.select(F.col("other").alias("node"))
        edges = _relabel_and_swap(
            mapping.join(_relabel_and_swap(mapping.join(edges)), keys_like=other_nodes)
        )
    if not contractions:
        return edges.select("node", F.col("node").alias("label"))

    components = contractions.pop()
    for mapping in reversed(contractions):
        members = mapping.entries.toDF("member", "node")
        labelled = components.join(members, "left").select(
            "member", F.coalesce("label", "node")
        )
        components = Lookup(labelled.toDF("node", "label"), "node")
    return components.entries


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def seeded_hash(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    def label_within_batches(batches):
        for batch in batches:
            encoded = batch.column(0).flatten().dictionary_encode()
            pairs = encoded.indices.to_numpy().reshape(-1, 2)
            parent = np.arange(len(encoded.dictionary))
            while np.diff(roots := parent[pairs]).any():
                np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                [encoded.dictionary, encoded.dictionary.take(parent)], ["node", "label"]
            )

    endpoints = F.array("node", "other")
    node_type = dict(edges.dtypes)["node"]
    hash_ordered = F.when(
        seeded_hash("node") <= seeded_hash("other"), endpoints
    ).otherwise(F.reverse(endpoints))
    return (
        edges.select(hash_ordered.alias("ends"))
        .mapInArrow(label_within_batches, f"node {node_type}, label {node_type}")
        .groupBy(*hash_prefixed_keys("node"))
        .agg(F.min_by("label", seeded_hash("label")).alias("label"))
        .select("node", "label")
    )


def _relabel_and_swap(labelled_edges: DataFrame) -> DataFrame:
    """Replace each edge's `node` with its label, then swap the endpoints."""
    return labelled_edges.select(
        F.col("other").alias("node"), F.col("label").alias("other")
    )
