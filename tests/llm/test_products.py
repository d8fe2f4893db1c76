import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickpress.llm import products
from tickpress.llm.products import search_products

SCHEMA = "vec_id long, embedding array<double>, row long, band string"


def expected(rows, every=50, k=5):
    """All products in Python integers, which have no limit."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, (i, v) in enumerate(usable):
        if i is not None and i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j is None, j or 0)
                            for m, (j, w) in enumerate(usable) if m != n)[:k]
            found += [(i, rank, None if nameless else j, -s) for rank, (s, nameless, j) in enumerate(scores, 1)]
    return sorted(found, key=repr)


def searched(spark, rows, every=50, k=5):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    return sorted((tuple(r) for r in search_products(table, F.col("vec_id") % every == 0, k).collect()), key=repr)


@pytest.mark.parametrize("tile", [64, 4096])
def test_equals_all_products(spark, monkeypatch, tile):
    monkeypatch.setattr(products, "TILE", tile)
    monkeypatch.setattr(products, "STEP", 16)
    monkeypatch.setattr(products, "HEAD", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 24)) @ np.diag(np.linspace(2, 0.1, 24)) * rng.lognormal(size=(400, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # one very common vector, some of it queries
    assert searched(spark, rows) == expected(rows)


def test_tiles_and_queries_meet_in_many_partitions(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(200, 6)))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert searched(spark, rows) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [0.0, 0.0]),
            (50, []), (6, [0.001, -0.001]), (7, [1.0]), (8, [1.0, 1.0, 9.0]), (None, [1.0, -0.5]), (0, [1.0, -0.5]),
            (2 ** 60 + 1, [1.0, -0.5]), (100, [-3.0, 2.0])]
    assert searched(spark, rows) == expected(rows)
    assert searched(spark, rows, k=50) == expected(rows, k=50)
    assert searched(spark, rows[:1]) == searched(spark, []) == []
    assert searched(spark, [(0, []), (1, [])]) == [(0, 1, 1, 0)]


def test_products_beyond_exact_doubles(spark):
    rows = [(50 * i, [float(2 ** 20 + i), float(3 ** i), 1.0 / 256]) for i in range(12)]
    assert searched(spark, rows) == expected(rows)
    # Beyond 64 bits, scores end at the range's limits.
    huge = [(0, [2.0 ** 50]), (1, [2.0 ** 50]), (2, [-2.0 ** 50]), (3, [1.0 / 256])]
    limit = int(products.LARGEST)
    assert searched(spark, huge) == [(0, 1, 1, limit), (0, 2, 3, 2 ** 58), (0, 3, 2, -limit)]
