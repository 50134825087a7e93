"""Graph operators on edge DataFrames: connected components and PageRank.

Both are iterative DataFrame jobs.  Each round reads the previous round's
node values exactly once -- a join with a static "edges plus one self row per
node" table -- followed by a grouped aggregate on the target node, which Spark
aggregates map-side first, so a node with a huge degree costs one partial row
per task.  The static tables are materialised once; the per-round values are
cut from their lineage on the shared checkpoint folder, so plans never grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.iterative import cut_lineage


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (src, dst), self-loops dropped, distinct."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """node, component (the smallest node id in its component), component_size.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label.  Labels only fall and stay inside the component, and the
    component's smallest node never changes label, so at the fixed point every
    node holds that node.  Pointer jumping shortens long paths, so the number
    of rounds grows with the logarithm of the diameter, not the diameter.
    """
    both = undirected(edges)
    nodes = both.select(F.col("src").alias("node")).distinct()
    # Static: every neighbour edge, plus a self row per node that carries its old label.
    spread = cut_lineage(both.withColumn("self", F.lit(False)).unionByName(
        nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(True).alias("self"))))
    labels = cut_lineage(nodes.withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        stepped = (spread.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.min("label").alias("label"), F.max(F.when(F.col("self"), F.col("label"))).alias("old")))
        hops = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = cut_lineage(
            stepped.join(hops, "label", "left")
            .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 300,
             checkpoint_every: int = 5) -> DataFrame:
    """node, rank: stationary PageRank with uniform teleport; dangling mass spread evenly.

    p(v) = (1-d)/N + d * (sum over u->v of p(u)/out(u) + sum over dangling w of p(w)/N).
    Power iteration until the L1 change is below ``tol``; one action per round
    returns both the change and the next round's dangling mass.
    """
    e = edges.where(F.col("src") != F.col("dst")).distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_deg"))
    nodes = cut_lineage(nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left")
                        .select("node", F.coalesce(F.col("out_deg"), F.lit(0)).cast("long").alias("out_deg")))
    # Static: each edge with its weight 1/out(src), plus a self row per node (weight 0).
    flows = cut_lineage(
        e.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out_deg")).alias("w"),
                                      F.lit(False).alias("self"), F.lit(None).cast("long").alias("out_deg"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"),
                                  F.lit(True).alias("self"), "out_deg")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = cut_lineage(nodes.select("node", "out_deg", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out_deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        # A broadcast would send every node's rank through the driver in every round.
        new = (flows.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src")
               .groupBy(F.col("dst").alias("node"))
               .agg(F.sum(F.col("rank") * F.col("w")).alias("c"),
                    F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
                    F.max("out_deg").alias("out_deg"))
               .select("node", "out_deg", (F.lit(base) + damping * F.col("c")).alias("rank"), "old"))
        new = cut_lineage(new) if round_no % checkpoint_every == 0 else new.persist()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("out_deg") == 0, F.col("rank"))), F.lit(0.0))).first()
        ranks.unpersist()
        ranks = new.drop("old")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {delta} after {max_rounds} rounds")
    return ranks.select("node", "rank")
