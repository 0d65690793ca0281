"""Connected components of links between documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.storage import stored

#: Links that one task joins with union-find; more are first merged across tasks.
TASK_LINKS = 1_000_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = parent.setdefault(node, node)
        while parent[top] != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = list(parent)
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["node", "component"])


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``links`` has long columns ``a`` and ``b``; links may repeat and come in
    either direction. While there are more than ``task_links``, every node
    merges into the first of its neighbours and itself by a hash, which leaves
    a fraction of the nodes, each in place of those merged into it.
    """
    left = stored(links.select("a", "b").where("a != b").distinct(), "links")
    merges = []
    while left.count() > task_links:
        both = left.union(left.select("b", "a"))
        ranked = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))
        first = F.least(F.min(ranked("b")), ranked("a"))
        into = stored(both.groupBy("a").agg(first.alias("first")).select("a", F.col("first.node").alias("into")), "merges")
        merges.append(into)
        for end in ("a", "b"):
            left = left.join(into.select(F.col("a").alias(end), "into"), end).drop(end).withColumnRenamed("into", end)
        left = stored(left.select("a", "b").where("a != b").distinct(), "links")
    found = stored(left.coalesce(1).mapInArrow(_union_find, "node long, component long"), "components")
    for into in reversed(merges):
        above = found.withColumnsRenamed({"node": "into"})
        found = into.join(above, "into", "left").select(F.col("a").alias("node"), F.coalesce("component", "into").alias("component"))
    if merges:
        # A hash chose the nodes that stand for others, so the smallest is looked up at the end.
        found = stored(found, "components")
        least = stored(found.groupBy("component").agg(F.min("node").alias("least")), "least-nodes")
        found = found.join(least, "component").select("node", F.col("least").alias("component"))
    return found
