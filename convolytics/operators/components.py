"""Connected components for graphs of arbitrary size and topology."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.operators.joins import lookup_join
from convolytics.sources.workspace import stored

EDGES_PER_TASK = 500_000


def _label_local_components(edges: pa.Table) -> pa.Table:
    """Label components with vectorized union-find, using the smallest node id as each root."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[parent]})


def reduce_to_spanning_edges(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges ``(a, b)``, preserving components. Cliques become stars before any shuffle."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_star_edges(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            return (
                _label_local_components(pa.Table.from_batches(buffer)).to_batches()
                if buffer
                else []
            )

        buffer, num_edges = [], 0
        for batch in batches:
            buffer, num_edges = [*buffer, batch], num_edges + len(batch)
            if num_edges >= edges_per_task:
                yield from to_star_edges(buffer)
                buffer, num_edges = [], 0
        yield from to_star_edges(buffer)

    reduced = edges.select("a", "b").mapInArrow(
        reduce_partition, "node long, component long"
    )
    return reduced.toDF("a", "b").filter("a != b")


def connected_components(
    edges: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = stored,
    edges_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Label each ``node`` with the smallest id reachable from it, as ``component``.

    ``edges`` has the columns ``(a, b)`` and should already be materialized. Uses randomized graph
    contraction: each node selects as its representative the neighbor, or itself, that comes first in
    a random order, and nodes with the same representative merge. Stars and cliques collapse in one
    round and chains shrink by a third. This repeats until at most ``edges_per_task`` edges remain.
    """
    if edges.count() <= edges_per_task:
        single_group = edges.select("a", "b", F.lit(level).alias("level")).groupBy(
            "level"
        )
        return materialize_fn(
            single_group.applyInArrow(
                _label_local_components, "node long, component long"
            )
        )

    endpoints = F.array("a", "b")
    candidates = edges.select(
        F.explode(endpoints).alias("node"), F.explode(endpoints).alias("option")
    )
    representative = F.min_by("option", F.xxhash64(F.lit(level), "option")).alias(
        "pick"
    )
    representatives = materialize_fn(candidates.groupBy("node").agg(representative))
    contracted = lookup_join(
        edges.select("a", "b"), representatives.toDF("a", "left"), ["a"]
    )
    contracted = lookup_join(
        contracted, representatives.toDF("b", "right"), ["b"]
    ).filter("left != right")
    contracted = contracted.select(
        F.least("left", "right"), F.greatest("left", "right")
    ).toDF("a", "b")
    labels = connected_components(
        materialize_fn(contracted.distinct()), materialize_fn, edges_per_task, level + 1
    )

    labeled_nodes = lookup_join(
        representatives, labels.toDF("pick", "label"), ["pick"], "left"
    )
    labeled_nodes = labeled_nodes.select(
        "node", F.coalesce("label", "pick").alias("label")
    )
    component_ids = materialize_fn(
        labeled_nodes.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialize_fn(
        lookup_join(labeled_nodes, component_ids, ["label"]).select("node", "component")
    )
