"""Distributed connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond".

Every edge points from a node to a parent with a smaller ID. Two steps alternate until only star graphs remain: each
task contracts its partition's edges into local stars, then pointer jumping redirects every edge to its grandparent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.session import materialize

_BATCHES_AT_ONCE = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for bigint edges ``(a, b)``, where ``root`` is the smallest node in the component.

    Roots get no row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored. A component
    is never collected into one task: edges are partitioned by their larger endpoint, and adaptive query execution
    splits the skewed join when a parent has very many children.
    """
    edges = edges_df.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        sorted_edges = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node", "parent")
        )
        contracted = materialize(
            sorted_edges.mapInArrow(
                _contract_partition, "node bigint, parent bigint, own boolean"
            )
        )
        grandparents = contracted.where("own").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        edges = materialize(
            contracted.join(grandparents.hint("merge"), "parent", "left").selectExpr(
                "node",
                "coalesce(grandparent, parent) AS parent",
                "own AND grandparent IS NULL AS settled",
            )
        )
        if not edges.where("NOT settled").count():
            return edges.selectExpr("node", "parent AS root")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into stars. Each node in the partition gets exactly one edge flagged ``own``.

    The edge of a chunk's last node is carried over to the next chunk, which may contain more edges for that node.
    """
    carryover: list[pa.RecordBatch] = []
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        nodes, parents = (
            np.concatenate([batch[name] for batch in (*carryover, *chunk)])
            for name in ("node", "parent")
        )
        vertices, roots = _local_components(nodes, parents)
        stars = pa.record_batch(
            {"node": vertices, "parent": roots, "own": np.isin(vertices, nodes)}
        )
        stars = stars.filter(vertices != roots)
        yield stars[:-1]
        carryover = [stars[-1:]]
    yield from carryover


def _local_components(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct vertices of the edges and, for each, the smallest vertex in its local component."""
    vertices, endpoints = np.unique(np.stack([nodes, parents]), return_inverse=True)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return vertices, vertices[roots]
