"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: the first links every larger
neighbour of a node to the least node it can see, the second does the same for
the smaller ones. The edges shrink to one star per component in a number of
rounds that grows with the logarithm of the graph's size, also for long chains.
Both steps are aggregations and equi-joins on single edges, so no component is
ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) for every node that has an edge to another node.

    ``component`` is the least id of the component. Edges may be repeated,
    given in either direction or join a node to itself; edges with a null end
    are ignored. The ids may have any ordered type.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    )
    current = current.distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
