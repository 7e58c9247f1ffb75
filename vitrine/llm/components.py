"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a long, b long)``.

    ``component`` is the smallest node of the component. Loops and repeated edges do no
    harm; edges with a null end are ignored; no edges give no rows.

    Each round lets every node join its neighbour of lowest hash and keeps the edges
    between the merged nodes. A constant share of the nodes goes in each round, in chains
    as in stars, so the rounds grow with the logarithm of the graph. Every round is
    written to shared storage and read back, which ends its lineage.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels, number = None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("n")))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("n"))
        joined = stored(both.groupBy("a").agg(lowest.alias("low"))
                        .select(F.col("a").alias("node"), F.least(own, "low")["n"].alias("into")), f"joined-{number}")
        ends = (edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        edges = stored(ends.where("a <> b").distinct(), f"edges-{number}")
        if labels is None:
            labels = joined
        else:
            moved = joined.toDF("into", "next")
            labels = labels.join(moved, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
            labels = stored(labels, f"labels-{number}")
        number += 1
    if labels is None:
        return spark.createDataFrame([], "node long, component long")
    smallest = labels.groupBy("into").agg(F.min(F.least("node", "into")).alias("component"))
    return labels.join(smallest, "into").select("node", "component")


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for links between items 0 to ``size`` - 1."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (jump := root[root])).any():
            root = jump
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    return root
