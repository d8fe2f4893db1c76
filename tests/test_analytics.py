import datetime as dt
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickpress.operators.graph import pagerank
from tickpress.operators.similarity import near_duplicate_links
from tickpress.plans.prices import daily_returns
from tickpress.sources.tables import SCHEMAS


def test_pagerank_matches_linear_solve(spark):
    pairs = spark.createDataFrame(
        [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "D", 5), ("D", "E", 1)],
        "symbol_a string, symbol_b string, items bigint")
    got = {r["symbol"]: r["rank"] for r in pagerank(pairs).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in pairs.collect():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    share = w / w.sum(axis=0, keepdims=True)
    n = len(nodes)
    want = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node in nodes:
        assert got[node] == pytest.approx(want[idx[node]], abs=1e-8)


def test_pagerank_computes_its_pairs_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(items):
        computed.add(1)
        return items

    pairs = spark.createDataFrame([("A", "B", 3), ("B", "C", 2), ("A", "C", 1)], "symbol_a string, symbol_b string, n bigint")
    pagerank(pairs.select("symbol_a", "symbol_b", F.udf(count, "bigint")("n").alias("items"))).collect()
    assert computed.value == 3


def _letters(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def test_near_duplicates_against_brute_force(spark, sf):
    news = spark.read.schema(SCHEMAS["news_items"]).parquet(os.path.join(sf, "news_items.parquet"))
    got = {(r["link_a"], r["link_b"]): r["jaccard"] for r in near_duplicate_links(news).collect()}
    from tickpress.functions.text import clean_html
    items = news.where("link IS NOT NULL AND description IS NOT NULL").select(
        "link", clean_html(F.col("description")).alias("t")).distinct().collect()
    sets = {}
    for r in items:
        toks = _letters(r["t"])
        if len(toks) >= 3:
            sets.setdefault(r["link"], []).append({" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)})
    target = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        best = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if best >= 0.8:
            target[(a, b)] = best
    assert target, "expected some republished stories"
    assert len(set(got) & set(target)) >= 0.9 * len(target)
    for pair, j in got.items():
        assert j >= 0.7
        if pair in target:
            assert j == pytest.approx(target[pair])
