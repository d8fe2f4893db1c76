"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour
(large star), then its smaller neighbours and itself to the smallest of them
(small star). Chains shorten by a constant factor a round, so long chains end
after logarithmically many rounds. All steps are joins and partial aggregates; a
node with very many links is one row of the aggregate and a skewed join key, which
adaptive execution splits. Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Links have no direction; repeated links, links to oneself and links with a null
    end are allowed and change nothing. Nodes without a link to another have no row.
    """
    # Each round reads the links more than once, so they are stored before the first.
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    seen = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        state = tuple(links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
