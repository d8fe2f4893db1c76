"""Near-duplicate texts by SimHash, with an exact comparison in tiles.

A fingerprint sums up the word shingles of a text in 64 bits; texts whose
fingerprints differ in few bits are near-duplicates. Fingerprints are dealt into
tiles by the population counts of their bytes. Two fingerprints within the radius
have counts that differ by no more than the radius in all, so all other pairs of
tiles are skipped, and no link is lost. Inside a tile, numpy compares by exclusive
or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices, own_columns, stars
from tickpress.operators.components import connected_components
from tickpress.session import cut_lineage

BITS = 64
SEED = 42
# Four-bit counts leave room for steps this large.
MAX_RADIUS = 3
# Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16
# Pairs of fingerprints compared at a time.
PAIRS = 1 << 22


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned integer.

    Words are what stands between ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED)
                           for s in zip(*(part[i:] for i in range(width)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _tile(value: Column) -> Column:
    """The population counts of the eight bytes, four bits each.

    Counts are 0 to 8 and stand 4 higher here, so that adding a step never carries.
    """
    return sum((F.shiftleft((F.bit_count(F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255))) + 4)
                            .cast("bigint"), 4 * i) for i in range(1, 8)),
               (F.bit_count(value.bitwiseAND(F.lit(255))) + 4).cast("bigint"))


def _steps(radius: int) -> list[int]:
    """Distances to the tiles in reach, one of each opposite pair, so that two tiles meet once."""
    steps = {(0,) * 8}
    for _ in range(radius):
        steps |= {s[:i] + (s[i] + d,) + s[i + 1:] for s, i, d in product(steps, range(8), (-1, 1))}
    values = (sum(d << (4 * i) for i, d in enumerate(s)) for s in steps)
    return sorted(v for v in values if v > 0)


def _compare(home: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = max(1, PAIRS // len(home))
    for start in range(0, len(others), step):
        part = others[start:start + step]
        differing = (part[:, None] ^ home[None, :]).view(np.uint64)
        i, j = np.nonzero(np.bitwise_count(differing) <= radius)
        if len(i):
            yield part[i], home[j]


def _links(radius: int):
    """Compares rows sorted by tile, a tile's own fingerprints before those of its neighbours.

    Only the own fingerprints of one tile are kept between batches.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, home = None, np.empty(0, np.int64)
        for batch in batches:
            tiles, values, guest = (batch[c].to_numpy() for c in ("tile", "fingerprint", "guest"))
            starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]])
            ends = np.r_[starts[1:], len(tiles)]
            own = np.add.reduceat(~guest, starts)
            found = []
            for start, end, n in zip(starts, ends, own, strict=True):
                if tiles[start] != tile:
                    if not n:
                        continue
                    tile, home = tiles[start], np.empty(0, np.int64)
                if n:  # own fingerprints meet those before them and each other
                    new = values[start:start + n]
                    home = np.r_[home, new]
                    found += _compare(home, new, radius) if len(home) > 1 else ()
                if start + n < end:
                    found += _compare(home, values[start + n:end], radius)
            if found:
                a, b = stars(*(np.concatenate(side) for side in zip(*found)))
                yield pd.DataFrame({"a": a, "b": b})

    return compare


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints within ``radius`` bits, directly or by others."""
    tiled = distinct.select("fingerprint", _tile(F.col("fingerprint")).alias("tile"))
    guests = tiled.select("fingerprint", F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step")).select(
        "fingerprint", (_tile(F.col("fingerprint")) + F.col("step")).alias("tile"), F.lit(True).alias("guest"))
    rows = tiled.withColumn("guest", F.lit(False)).unionByName(guests) if radius else tiled.withColumn(
        "guest", F.lit(False))
    return (rows.repartition("tile").sortWithinPartitions("tile", "guest")
            .mapInPandas(_links(radius), "a bigint, b bigint"))


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of each whole text."""
    def compute(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array([fingerprint(t, shingle) for t in rows["text"]], np.uint64)
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "fingerprint": values.view(np.int64)})

    return map_slices(own_columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long")),
                      compute, doc_id=pa.int64(), fingerprint=pa.int64())


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer;
    ``radius`` can be 3 at most.
    ``component_id`` is the smallest ``doc_id`` reachable by links, its own included.
    Equal fingerprints are compared as one, so a group of copies of any size costs a
    single comparison. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Repeated documents each get their row.
    """
    if radius > MAX_RADIUS:
        raise ValueError(f"radius can be {MAX_RADIUS} at most")
    marked = cut_lineage(fingerprints(docs, shingle, doc_id, text))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct, radius))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
