"""Weighted PageRank over the company co-mention network.

Power iteration on DataFrames: each step joins the edge list (with each edge's
share of its source's total weight) to the current ranks and sums the
contributions per target. Every node has at least one edge, so no rank mass
leaks. Lineage is cut with reliable checkpoints every few steps, and the
change between steps is measured at those points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.session import cut_lineage

DAMPING = 0.85


def pagerank(pairs: DataFrame, damping: float = DAMPING, tol: float = 1e-9, max_iter: int = 1000,
             check_every: int = 5) -> DataFrame:
    """Ranks summing to 1 with rank(i) = (1-d)/N + d * sum_j rank(j) * w(i,j) / W(j).

    One step is a join of the edge shares to the current ranks and one
    aggregation per target (each node also contributes a zero so that every
    node keeps a row). Every ``check_every`` steps the ranks are checkpointed
    and compared with the previous checkpoint; iteration stops once that
    change, which bounds the last step's change, is under ``tol``. Raises if
    that takes more than ``max_iter`` steps.
    """
    spark = pairs.sparkSession
    # The pairs are few, but may come from all news: both directions and the totals read them.
    pairs = cut_lineage(pairs, spark)
    directed = pairs.select(
        F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst"), F.col("items").cast("double").alias("w")
    ).unionByName(
        pairs.select(F.col("symbol_b").alias("src"), F.col("symbol_a").alias("dst"), F.col("items").cast("double").alias("w"))
    )
    totals = directed.groupBy("src").agg(F.sum("w").alias("_W"))
    edges = cut_lineage(directed.join(totals, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("share")), spark)
    nodes = cut_lineage(edges.select(F.col("src").alias("symbol")).distinct(), spark)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "symbol string, rank double")
    base = (1.0 - damping) / n
    zero = nodes.select("symbol", F.lit(0.0).alias("_in"))
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)), spark)
    checked = ranks
    for step in range(1, max_iter + 1):
        contrib = edges.join(ranks.withColumnRenamed("symbol", "src"), "src").select(
            F.col("dst").alias("symbol"), (F.col("rank") * F.col("share")).alias("_in")
        )
        ranks = contrib.unionByName(zero).groupBy("symbol").agg(
            (F.lit(base) + damping * F.sum("_in")).alias("rank")
        )
        if step % check_every == 0:
            ranks = cut_lineage(ranks, spark)
            change = ranks.join(checked.withColumnRenamed("rank", "_old"), "symbol").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            checked = ranks
            if change is not None and change < tol:
                return ranks
    raise RuntimeError(f"PageRank has not converged to {tol} within {max_iter} steps")
