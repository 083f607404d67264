"""Connected components of a graph held as DataFrames.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every step is a
join and an aggregate over the edge list, and the number of rounds grows with
the logarithm of the component size, not with its length, so long chains
(an object tracked over thousands of frames) need few rounds. Node ids can be
any orderable type; each component is labelled with its least node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sym(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges).where(F.col("src") != F.col("dst")).distinct()
    mins = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    j = sym.join(mins, "src")
    return j.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    j = oriented.join(mins, "src")
    to_min = j.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_edge = mins.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_edge).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst``.
    Returns ``(id, component)``. Each round's edge list is checkpointed to
    the session's checkpoint folder, which cuts the lineage; a round that
    changes nothing ends the loop.
    """
    cur = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    cur = _small_star(cur).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        changed = nxt.exceptAll(cur).limit(1).count() + cur.exceptAll(nxt).limit(1).count()
        cur = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node has one edge, to its root.
    roots = cur.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.select("id").distinct().join(roots.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.least(F.coalesce("component", "id"), F.col("id")).alias("component")
    )
