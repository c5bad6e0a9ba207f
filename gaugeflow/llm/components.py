"""Connected components with the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.sources.workspace import ScratchFolder, materialize


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(n_nodes)``.

    The edges must fit in the memory of a single task.
    """
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(one, other)`` to ``root``, its component's minimum.

    Roots are omitted from the output. Self-loops and edges with a null endpoint are ignored. The
    number of iterations is logarithmic in the component size. Neighbors are only aggregated to
    their minimum, never collected into a list, and every step is materialized as a table.
    """
    with ScratchFolder(df.sparkSession) as scratch:
        cols = [
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        ]
        edges = scratch.keep(
            df.filter(F.col("one") != F.col("other")).select(*cols).distinct()
        )
        while True:
            reverse = edges.select(
                F.col("root").alias("node"), F.col("node").alias("root")
            )
            min_node = F.min(F.least("node", "root")).alias("smallest")
            stats = (
                edges.union(reverse)
                .groupBy("node")
                .agg(min_node, F.count("*").alias("degree"))
            )
            stats = scratch.keep(stats)
            if stats.filter(
                (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
            ).isEmpty():
                return materialize(edges)

            # Large-star: connect each node's larger neighbors to the minimum of its neighborhood.
            large_star = (
                reverse.join(stats, "node")
                .select("root", "smallest")
                .toDF("node", "root")
            )
            large_star = scratch.keep(large_star.distinct())
            # Small-star: connect each node and its smaller neighbors to their minimum.
            minima = scratch.keep(
                large_star.groupBy("node").agg(F.min("root").alias("smallest"))
            )
            relinked = large_star.join(minima, "node").filter(
                F.col("root") != F.col("smallest")
            )
            small_star = minima.union(relinked.select("root", "smallest")).toDF(
                "node", "root"
            )
            edges = scratch.keep(small_star.distinct())
