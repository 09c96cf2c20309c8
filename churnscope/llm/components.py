"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.shingles import mix
from churnscope.llm.storage import ship_task_code
from churnscope.sources.tables import stored


def _find(parent: dict[int, int], node: int) -> int:
    root = node
    while parent[root] != root:
        root = parent[root]
    while parent[node] != root:
        parent[node], node = root, parent[node]
    return root


def _priority(nodes: np.ndarray, level: int) -> np.ndarray:
    return mix(nodes.view(np.uint64) + np.uint64(level + 1)).view(np.int64)


def _local_forest(level: int):
    """Union-find over the links of one task: each node with the first node of its local group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parent.setdefault(a, a)
                parent.setdefault(b, b)
                parent[_find(parent, a)] = _find(parent, b)
        if not parent:
            return
        nodes = np.fromiter(parent, dtype=np.int64, count=len(parent))
        roots = np.fromiter((_find(parent, n) for n in parent), dtype=np.int64, count=len(parent))
        rank = _priority(nodes, level)
        order = np.lexsort((rank, roots))
        starts = np.flatnonzero(np.r_[True, np.diff(roots[order]) != 0])
        lengths = np.diff(np.r_[starts, len(order)])
        first = order[np.repeat(starts, lengths)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[order]), pa.array(nodes[first]), pa.array(rank[first])], names=["node", "root", "rank"]
        )

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the least node reachable.

    Each level runs union-find inside every task, lets a node that several tasks
    have grouped follow one of its group heads, and passes on only the links
    between heads. Heads are chosen by a fresh pseudo-random order at each level,
    so long chains shrink by a constant share however the ids are ordered.
    No step gathers the links in one place. Links with a null end are ignored;
    without links the result is empty.
    """
    spark = links.sparkSession
    ship_task_code(spark)
    links = links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL").select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    levels: list[DataFrame] = []
    while True:
        forest = stored(links.mapInArrow(_local_forest(len(levels)), "node bigint, root bigint, rank bigint"), "forest")
        heads = forest.groupBy("node").agg(F.min(F.struct("rank", "root")).alias("h"), F.count(F.lit(1)).alias("n"))
        followed = heads.select("node", F.col("h.root").alias("head"), "n")
        levels.append(followed.select("node", "head"))
        several = followed.where("n > 1").select("node", "head")
        links = stored(
            forest.join(several, "node").where("root <> head").select(F.col("head").alias("a"), F.col("root").alias("b")).distinct(),
            "head-links",
        )
        if links.isEmpty():
            break
    resolved = levels.pop()
    while levels:
        upper = resolved.select(F.col("node").alias("head"), F.col("head").alias("top"))
        resolved = levels.pop().join(upper, "head", "left").select("node", F.coalesce("top", "head").alias("head"))
    resolved = stored(resolved, "heads")
    least = resolved.groupBy("head").agg(F.min("node").alias("component"))
    return resolved.join(least, "head").select("node", "component")
