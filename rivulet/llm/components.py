"""Connected components of an edge table by randomised contraction.

Each round gives every node a random rank, maps it to the lowest-ranked node among itself and its
neighbours, and keeps the edges between different targets. The number of nodes with edges falls by
a constant factor a round whatever the shape (chains and stars included), so rounds grow with the
logarithm of the largest component. A node's neighbours are only ever reduced to a minimum by a
partial aggregate, and the joins have one row per node on one side, which lets adaptive execution
split a node that holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``edges(a, b)``; ``component_id`` is the smallest id
    of the component. Loops, repeated and reversed edges, and edges with a null end, change nothing;
    no edges give no rows."""
    pair = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = stored(edges.where("a is not null and b is not null and a != b").select(*pair).distinct(), "edges")
    layers: list[DataFrame] = []
    while not left.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(len(layers)), c)
        ends = left.select(F.col("a").alias("id"), F.col("b").alias("near")).union(left.select("b", "a"))
        lowest = ends.groupBy("id").agg(F.min(F.struct(rank(F.col("near")).alias("r"), F.col("near"))).alias("low"))
        layer = stored(
            lowest.select("id", F.when(rank(F.col("id")) <= F.col("low.r"), F.col("id")).otherwise(F.col("low.near")).alias("to")),
            "layer",
        )
        layers.append(layer)
        a, b = layer.toDF("a", "to_a"), layer.toDF("b", "to_b")
        moved = left.join(a, "a").join(b, "b").where("to_a != to_b")
        left = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not layers:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    root = layers[-1]
    for layer in reversed(layers[:-1]):
        above = root.toDF("to", "root")
        root = stored(layer.join(above, "to", "left").select("id", F.coalesce("root", "to").alias("to")), "roots")
    smallest = stored(root.groupBy("to").agg(F.min("id").alias("component_id")), "smallest")
    return root.join(smallest, "to").select("id", "component_id")
