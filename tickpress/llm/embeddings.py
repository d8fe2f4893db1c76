"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has its own small codebook; the pairs of codewords form a
fine grid of cells, and every vector lies in one. A vector looks for partners in the
cells nearest to it, in the order of a multi-sequence traversal, until the share of
partners that the index is to find is reached. Found pairs are checked by their exact
cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices, own_columns, stars
from tickpress.operators.components import connected_components
from tickpress.session import cut_lineage

# Vectors from which the codebooks and the number of visits are learned, at most.
SAMPLE = 20_000
# Share of partners at the threshold itself that one side's visits find. A pair can be
# found from either side, and closer pairs more easily, so the index finds more.
RECALL = 0.95
# Vectors of a cell, and visitors to it, that one task compares at a time.
CELL_ROWS, VISITOR_ROWS = 2_000, 8_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow for large components."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        Merges the two sorted lists of codeword distances. A pair of ranks (i, j) comes
        after all pairs with smaller ranks, so only those with (i+1)(j+1) <= count can be
        among the first.
        """
        half = self.first.shape[1]
        near, ranked = [], []
        for part, book in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)):
            distance = (book ** 2).sum(1) - 2 * part @ book.T
            ranked.append(np.argsort(distance, axis=1, kind="stable"))
            near.append(np.take_along_axis(distance, ranked[-1], axis=1))
        i, j = np.nonzero(np.outer(np.arange(1, len(self.first) + 1), np.arange(1, len(self.second) + 1)) <= count)
        order = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :count]
        cells = ranked[0][:, i] * len(self.second) + ranked[1][:, j]
        return np.take_along_axis(cells, order, axis=1)

    def calibrate(self, sample: np.ndarray, threshold: float, recall: float) -> None:
        """Sets ``visits`` so that a partner at exactly the threshold is met with probability ``recall``."""
        rng = np.random.default_rng(5)
        noise = rng.normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        partners = threshold * sample + np.sqrt(1 - threshold ** 2) * unit(noise)
        homes = self.nearest(partners, 1)
        ranks = (self.nearest(sample, len(self.first) * len(self.second)) == homes).argmax(1)
        self.visits = int(np.quantile(ranks, recall, method="higher")) + 1


def learn_index(vectors: DataFrame, threshold: float, recall: float = RECALL) -> MultiIndex:
    """An index from the ``vector`` column of at most 20,000 rows.

    The grid has about as many cells as the square root of the number of vectors, so
    that cells and their number grow alike.
    """
    codewords = max(2, round(vectors.count() ** 0.25))
    sample = cut_lineage(vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector"))
    rows = sample.limit(2_000).toPandas()["vector"]
    known = unit(np.stack(rows.to_numpy()))
    half = known.shape[1] // 2
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    scaled = sample.select(F.transform("vector", lambda x: x / length).alias("vector"))
    books = []
    for start, size in ((1, half), (half + 1, known.shape[1] - half)):
        part = scaled.select(array_to_vector(F.slice("vector", start, size)).alias("features"))
        books.append(np.array(KMeans(k=codewords, maxIter=8, seed=11).fit(part).clusterCenters()) if size else np.zeros((1, 0)))
    index = MultiIndex(*books)
    if known.shape[1] > 1:
        index.calibrate(known, threshold, recall)
    return index


def _comparable(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose vectors can be compared, with the length in their ``group``; and the others."""
    usable = F.coalesce(
        F.col("group").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    wide = rows.withColumn("vector", F.transform("vector", lambda x: x.cast("double") + 0.0))  # -0.0 becomes 0.0
    return (wide.where(usable).withColumn("group", F.concat_ws(":", F.size("vector"), F.col("group").cast("string"))),
            wide.where(~usable))


def _place(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """Unit vectors with their own ``cell`` and the cells that they visit."""
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.stack(rows["vector"].to_numpy()))
        visits = index.nearest(vectors, index.visits)
        return rows.assign(vector=list(vectors), cell=visits[:, 0], visits=list(visits))

    return map_slices(distinct.select("id", "group", "weight", "vector"), place, id=pa.int64(), group=pa.string(),
                      weight=pa.int64(), vector=pa.list_(pa.float64()), cell=pa.int32(), visits=pa.list_(pa.int32()))


def _compare(threshold: float):
    """Pairs of one cell's vectors and its visitors: stars of links, and how many partners each has."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        home, guest = (rows[rows["visitor"] == v] for v in (False, True))
        nothing = pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        if home.empty or guest.empty:
            return nothing
        cosine = np.stack(guest["vector"].to_numpy()) @ np.stack(home["vector"].to_numpy()).T
        i, j = np.nonzero(cosine >= threshold)
        a, b = guest["id"].to_numpy()[i], home["id"].to_numpy()[j]
        # If both visit each other, the pair counts where the smaller id is the visitor.
        back = (np.stack(home["visits"].to_numpy())[j] == guest["cell"].to_numpy()[i][:, None]).any(1)
        once = (a != b) & (~back | (a < b))
        i, j, a, b = i[once], j[once], a[once], b[once]
        if not len(a):
            return nothing
        partners = pd.DataFrame({"a": np.r_[a, b], "n": np.r_[home["weight"].to_numpy()[j], guest["weight"].to_numpy()[i]]})
        counts = partners.groupby("a", as_index=False)["n"].sum().assign(b=-1)
        x, y = stars(a, b)
        return pd.concat([counts[["a", "b", "n"]], pd.DataFrame({"a": x, "b": y, "n": 0})])

    return compare


def _dealt(placed: DataFrame) -> DataFrame:
    """Each cell's vectors with its visitors, under one ``key``; crowded cells are split into several keys."""
    homes = placed.withColumn("tile", F.col("cell")).withColumn("visitor", F.lit(False))
    visitors = placed.withColumn("tile", F.explode("visits")).withColumn("visitor", F.lit(True))
    here, there = (side.groupBy("group", "tile").count() for side in (homes, visitors))
    parts = cut_lineage(here.join(there.withColumnRenamed("count", "calls"), ["group", "tile"]).select(
        "group", "tile", F.ceil(F.col("count") / CELL_ROWS).alias("home_parts"),
        F.ceil(F.col("calls") / VISITOR_ROWS).alias("call_parts")))

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, against every part of the other."""
        return side.join(parts, ["group", "tile"]).withColumn(
            own, F.pmod(F.xxhash64("id"), F.col(f"{own}s"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).select(
            F.struct("group", "tile", "home_part", "call_part").alias("key"),
            "id", "weight", "vector", "cell", "visits", "visitor")

    return spread(homes, "home_part", "call_part").unionByName(spread(visitors, "call_part", "home_part"))


def link_embeddings(embeddings: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id",
                    vector: str = "embedding", group: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``.

    Vectors of equal ``group`` and length are linked if their cosine is ``threshold`` or
    more; no pair below it is ever linked, and the index finds about 99 % of the pairs at
    the threshold and more of closer ones. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable by links, its own
    included. Vectors that are null, zero or have null or non-finite components, and those
    without a group, are linked with nothing. Equal vectors are compared as one.
    """
    rows = own_columns(embeddings, vec_id=vec_id, vector=vector, group=group)
    marked, alone = _comparable(rows)
    distinct = cut_lineage(
        marked.groupBy("group", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
        .withColumn("id", F.monotonically_increasing_id()))
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    padded = distinct.withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    placed = cut_lineage(_place(padded, learn_index(padded, threshold)))
    found = cut_lineage(_dealt(placed).groupBy("key").applyInPandas(_compare(threshold), "a long, b long, n long"))
    partners = found.where("b < 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("partners"))
    groups = connected_components(found.where("b >= 0")).withColumnRenamed("node", "id")
    joined = distinct.join(partners, "id", "left").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = joined.join(least, "component").select(
        "group", "vector", "component_id", (F.col("weight") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    linked = marked.join(known, ["group", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
