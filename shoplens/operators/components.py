"""Connected components and density clustering on DataFrame edge lists.

Components use the alternating large-star / small-star rounds of Kiveris et al. (2014),
which converge in O(log^2 n) rounds even on long chains (plain label propagation needs as
many rounds as the longest path). Each round's edge set is checkpointed to the session's
checkpoint folder, so the plan and lineage stay the size of one round. Rounds join by sorting:
broadcast tables of many rounds would pile up in the memory of the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(sym: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's closed neighbourhood."""
    m = sym.groupBy("u").agg(F.min("v").alias("mn")).select(
        "u", F.least("u", "mn").alias("m"))
    return (sym.join(m.hint("merge"), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the least of them."""
    d = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")) \
             .where(F.col("hi") != F.col("lo")).distinct()
    m = d.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = (d.join(m.hint("merge"), "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
              .where(F.col("u") != F.col("v")))
    return spokes.unionByName(m.select(F.col("hi").alias("u"), F.col("m").alias("v")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component = least node id.

    Nodes without edges do not appear; callers add them as their own component.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    cur = _symmetric(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur))
        nxt = _symmetric(nxt).checkpoint()
        oriented = nxt.where(F.col("u") > F.col("v"))
        # a star forest: no node is both a child (u > v) and a parent (v) of another edge
        unsettled = oriented.join(oriented.select(F.col("u").alias("v")).distinct().hint("merge"), "v",
                                  "left_semi").limit(1).count()
        cur = nxt
        if unsettled == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = cur.where(F.col("u") > F.col("v")).groupBy("u").agg(F.min("v").alias("component"))
    roots = cur.where(F.col("u") < F.col("v")).select(F.col("u").alias("node")).distinct() \
               .join(parent.select(F.col("u").alias("node")).hint("merge"), "node", "left_anti") \
               .select("node", F.col("node").alias("component"))
    return parent.select(F.col("u").alias("node"), "component").unionByName(roots)


def dbscan(pairs: DataFrame, min_pts: int, a: str = "id_a", b: str = "id_b",
           sizes: DataFrame | None = None) -> DataFrame:
    """Density clusters from neighbour pairs (each unordered pair once, no self pairs).

    A point can stand for several at the same place: ``sizes (id, n)`` lists how many, for all
    points, and they are neighbours of each other. Core points have at least ``min_pts`` neighbours. Clusters are the connected components
    of core points over core-core pairs, named by their least core id; a non-core point with
    a core neighbour joins the least cluster among them; other points are noise (no row).
    Returns ``(id, cluster_id, is_core)``.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select(a, b).checkpoint(eager=True)  # read four times below
    nb = pairs.select(F.col(a).alias("id"), F.col(b).alias("nb")).unionByName(
        pairs.select(F.col(b).alias("id"), F.col(a).alias("nb")))
    if sizes is None:
        sizes = nb.select("id").distinct().withColumn("n", F.lit(1))
    near = (nb.join(sizes.select(F.col("id").alias("nb"), F.col("n").alias("k")), "nb")
            .groupBy("id").agg(F.sum("k").alias("near")))
    core = (sizes.join(near, "id", "left")
            .where(F.col("n") - 1 + F.coalesce("near", F.lit(0)) >= min_pts).select("id")
            .checkpoint(eager=True))
    core_nb = nb.join(core, "id", "left_semi").join(
        core.select(F.col("id").alias("nb")), "nb", "left_semi")
    comps = connected_components(core_nb.where(F.col("id") < F.col("nb")), "id", "nb")
    core_labels = (core.join(comps.withColumnRenamed("node", "id"), "id", "left")
                   .select("id", F.coalesce("component", "id").alias("cluster_id")))
    border = (nb.join(core, "id", "left_anti")
              .join(core_labels.select(F.col("id").alias("nb"), "cluster_id"), "nb")
              .groupBy("id").agg(F.min("cluster_id").alias("cluster_id")))
    return (core_labels.withColumn("is_core", F.lit(True))
            .unionByName(border.withColumn("is_core", F.lit(False))))
