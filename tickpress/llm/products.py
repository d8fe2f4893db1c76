"""Exact search for the largest inner products.

Vectors are met in order of length, longest first. A product can't exceed that of the two
lengths, so short vectors are left out as soon as a query has enough better ones. For the
others a few rotated components, which hold most of each vector, give a partial sum, and the
lengths of what remains bound the rest. Only vectors that could still win are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices
from tickpress.session import cut_lineage

# Candidates, and queries, that meet in one task, on average.
TILE = 4096
# Candidates met between two looks at what can still win.
STEP = 512
# The longest vectors, which give every query its first bound.
HEAD = 1024
# Rotated components in the partial sums.
LEADING = 16
# Bounds are widened by this share of the lengths, far more than their rounding errors.
SLACK = 1e-9
# Products below EXACT are exact in doubles in whatever order they are summed; above LARGEST they are cut.
EXACT, LARGEST = 2.0 ** 53, 2.0 ** 63 - 1024
NONE = np.iinfo(np.int64).min


class Block:
    """Integer vectors with their lengths, leading components and the lengths of what remains."""

    def __init__(self, rows: pd.DataFrame, rotation: np.ndarray):
        self.rows, self.ids = rows["row"].to_numpy(), rows["id"].to_numpy()
        self.vectors = np.array(rows["vector"].to_list(), dtype=float).reshape(len(rows), len(rotation))
        self.length = np.sqrt((self.vectors ** 2).sum(1))
        self.leading = self.vectors @ rotation
        self.rest = np.sqrt(np.maximum(self.length ** 2 - (self.leading ** 2).sum(1), 0) + SLACK * self.length ** 2)


def products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Inner products of integer vectors, none larger than ``longest``; exact in the range of 64 bits."""
    near = a @ b.T
    if longest < EXACT:
        return near.astype(np.int64)
    return np.where(np.abs(near) < LARGEST, a.astype(np.int64) @ b.astype(np.int64).T,
                    np.clip(near, -LARGEST, LARGEST).astype(np.int64))


def best(queries: Block, found: Block, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores, ids and rows of each query's ``k`` best in ``found``, ties to smaller ids; NONE where there are fewer.

    What is below a query's ``floor`` may be missing.
    """
    top = [np.full((len(floor), k), NONE) for _ in range(3)]
    floor = floor.copy()
    longest_first = np.argsort(-found.length, kind="stable")
    for start in range(0, len(longest_first), STEP):
        step = longest_first[start:start + STEP]
        asking = np.flatnonzero(queries.length * found.length[step[0]] * (1 + SLACK) >= floor)
        if not len(asking):
            break
        bound = (queries.leading[asking] @ found.leading[step].T + np.outer(queries.rest[asking], found.rest[step])
                 + SLACK * np.outer(queries.length[asking], found.length[step]))
        able = bound >= np.where(floor == NONE, -np.inf, floor)[asking][:, None]
        asking, step = asking[able.any(1)], step[able.any(0)]
        if not len(asking):
            continue
        step = step[np.argsort(found.ids[step], kind="stable")]
        scores = products(queries.vectors[asking], found.vectors[step], queries.length.max() * found.length[step].max())
        scores[queries.rows[asking][:, None] == found.rows[step]] = NONE
        chosen = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        new = np.take_along_axis(scores, chosen, 1), found.ids[step][chosen], found.rows[step][chosen]
        both = [np.concatenate([old[asking], late], 1) for old, late in zip(top, new, strict=True)]
        order = np.lexsort((both[1], ~both[0]), axis=1)[:, :k]
        for old, late in zip(top, both, strict=True):
            old[asking] = np.take_along_axis(late, order, 1)
        floor[asking] = np.maximum(floor[asking], top[0][asking, -1])
    return tuple(top)


def _integers(vectors: DataFrame) -> DataFrame:
    """Rows that take part, with whole components, all of one size, and their ``length``."""
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < 2.0 ** 55)))
    scaled = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    width = F.lit(scaled.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = scaled.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    return padded.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def learn_rotation(vectors: DataFrame) -> np.ndarray:
    """Directions that hold most of the vectors, as orthonormal columns."""
    unit = vectors.select(array_to_vector(
        F.transform("vector", lambda x: x / F.greatest("length", F.lit(1.0)))).alias("features"))
    width = len(unit.first()["features"])
    return PCA(k=min(LEADING, width), inputCol="features").fit(unit).pc.toArray() if width else np.zeros((0, 0))


def _dealt(found: DataFrame, asking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates in tiles of similar length, and queries at the tiles long enough to matter to them."""
    # An integer, like all keys of both sides: equal numbers of different types are dealt to different partitions.
    band = F.floor(4 * F.log2(F.greatest("length", F.lit(1.0)))).cast("int")
    # A band for each quarter of a power of two: some hundreds at most.
    bands = found.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"), F.max("length").alias("longest")).collect()
    sizes = {b["band"]: -(-b["rows"] // TILE) for b in bands}
    tiles = F.array(*[F.struct(F.lit(b["band"]).alias("band"), F.lit(sizes[b["band"]]).alias("tiles"),
                               F.lit(b["longest"]).alias("longest")) for b in bands])
    calls = max(1, -(-asking.count() // TILE))

    def spread(parts: Column) -> Column:
        return F.pmod(F.xxhash64("row"), parts).cast("int")

    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("band"))
    homes = found.withColumn("band", band).select(
        "row", "id", "vector", "band", spread(size).alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(calls - 1))).alias("call"))
    reached = F.filter(tiles, lambda b: F.col("length") * b["longest"] * (1 + SLACK) >= F.col("floor"))
    guests = asking.select("row", "id", "vector", "floor", spread(F.lit(calls)).alias("call"), F.inline(reached)).select(
        "row", "id", "vector", "floor", "band", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "call")
    return homes, guests


def search_products(vectors: DataFrame, asks: Column, k: int = 5, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``asks``: query_id, rank, vec_id, score.

    Each component x counts as floor(256 * x). A query meets every row but itself, and gets
    all of them if they are fewer than ``k``. Ties go to the smaller ``vec_id``, then to rows
    with one; no score is missed or estimated. ``asks`` is a condition on the columns of ``vectors``.

    Vectors that are null or have components that are null, not finite or of 2^55 or more take
    no part. A shorter vector counts as if it went on with zeros. Scores beyond 64 bits are cut
    to that range. Repeated rows are rows of their own. An empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"),
                          F.coalesce(asks, F.lit(False)).alias("asks"))
    # Rows without an id have negative row numbers and the largest id, so that no worker sees a null.
    number = F.monotonically_increasing_id()
    found = cut_lineage(_integers(rows).select(
        F.when(F.col("vec_id").isNull(), -1 - number).otherwise(number).alias("row"),
        F.coalesce("vec_id", F.lit(2 ** 63 - 1)).alias("id"), "vector", "length", "asks"))
    head = found.orderBy(F.desc("length"), "row").limit(HEAD).toPandas()
    schema = "query_id long, rank int, vec_id long, score long"
    if len(head) < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    rotation = learn_rotation(found)
    longest = Block(head, rotation)

    def first_bound(rows: pd.DataFrame) -> pd.DataFrame:
        scores, _, _ = best(Block(rows, rotation), longest, k, np.full(len(rows), NONE))
        return rows.assign(floor=scores[:, -1])

    asking = cut_lineage(map_slices(
        found.where("asks").drop("asks"), first_bound, row=pa.int64(), id=pa.int64(), vector=pa.list_(pa.float64()),
        length=pa.float64(), floor=pa.int64()))

    def meet(guests: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        floor = guests["floor"].to_numpy()
        scores, ids, rows = best(Block(guests, rotation), Block(homes, rotation), k, floor) if len(guests) and len(homes) else (
            np.zeros((len(guests), k), np.int64) + NONE,) * 3
        i, j = np.nonzero((scores > NONE) & (scores >= floor[:, None]))
        return pd.DataFrame({"query": guests["row"].to_numpy()[i], "query_id": guests["id"].to_numpy()[i],
                             "row": rows[i, j], "id": ids[i, j], "score": scores[i, j]})

    homes, guests = _dealt(found, asking)
    keys = ["band", "tile", "call"]
    met = guests.groupBy(*keys).cogroup(homes.groupBy(*keys)).applyInPandas(
        meet, "query long, query_id long, row long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", F.desc("row")))
    return met.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.when(F.col("query") >= 0, F.col("query_id")).alias("query_id"), "rank",
        F.when(F.col("row") >= 0, F.col("id")).alias("vec_id"), "score")
