import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickpress.functions.timeparse import feed_time
from tickpress.operators import newsstats as S
from tickpress.operators.quality import validate_companies
from tickpress.plans import news as jobs
from tickpress.sources import feeds as FD
from tickpress.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def enriched(spark, sf):
    return jobs.enrich_news(spark, sf).cache()


def test_feed_time_forms(spark):
    cases = {
        "Tue, 05 Mar 2024 14:03:00 GMT": dt.datetime(2024, 3, 5, 14, 3),
        "Wed, 05 Mar 2024 14:03:00 +0200": dt.datetime(2024, 3, 5, 12, 3),
        "  Tue, 05 Mar 2024 14:03:00 UTC ": dt.datetime(2024, 3, 5, 14, 3),
        "\tTue, 05 Mar 2024 14:03:00 GMT\n": dt.datetime(2024, 3, 5, 14, 3),
        "2024-03-05T14:03:00Z": dt.datetime(2024, 3, 5, 14, 3),
        "2024-03-05T14:03:00-01:30": dt.datetime(2024, 3, 5, 15, 33),
        "Tue, 30 Feb 2024 14:03:00 GMT": None,
        "Tue, 05 Foo 2024 14:03:00 GMT": None,
        "2024-03-05 14:03:00": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "p string")
    got = {r["p"]: r["t"] for r in df.select("p", feed_time(F.col("p")).alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_co_mentions_match_python(spark, enriched):
    want = Counter()
    for r in enriched.select("mentioned").collect():
        for a, b in itertools.combinations(sorted(r["mentioned"]), 2):
            want[(a, b)] += 1
    got = {(r["symbol_a"], r["symbol_b"]): r["items"] for r in S.co_mention_pairs(enriched).collect()}
    assert got == dict(want)


def test_rollup_levels(spark, enriched):
    rows = S.company_news_rollup(enriched).collect()
    total = sum(len(r["mentioned"]) for r in enriched.select("mentioned").collect())
    alls = [r for r in rows if r["level"] == "all"]
    assert len(alls) == 1 and alls[0]["items"] == total and alls[0]["symbol"] is None
    by_symbol = {r["symbol"]: r["items"] for r in rows if r["level"] == "symbol"}
    pairs = Counter()
    for r in rows:
        if r["level"] == "symbol_channel":
            pairs[r["symbol"]] += r["items"]
    assert by_symbol == dict(pairs)


def test_trending_terms_ranked(spark, sf, enriched):
    lex = spark.read.schema(SCHEMAS["lexicon"]).parquet(os.path.join(sf, "lexicon.parquet"))
    words = {r["word"] for r in lex.collect()}
    got = S.trending_terms(enriched, lex, 3).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r["day"], []).append(r)
    for day, rows in by_day.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["term"] not in words and len(r["term"]) >= 3 for r in rows)
        keys = [(-r["items"], r["term"]) for r in rows]
        assert keys == sorted(keys)


def test_trailing_window(spark):
    rows = [("t", "l", "d", "p", s, ["A"], d, "c") for s, d in [
        (0.5, dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 3)), (-0.5, dt.date(2024, 1, 7)), (1.0, dt.date(2024, 1, 8))]]
    df = spark.createDataFrame(rows, "title string, link string, description string, pubDate string, sentiment double, "
                                     "mentioned array<string>, day date, channel_code string")
    got = {r["day"].day: (r["items_7d"], r["mean_sentiment_7d"]) for r in S.trailing_sentiment(df).collect()}
    assert got == {1: (1, 0.5), 3: (2, 0.5), 7: (3, 0.0), 8: (3, 0.25)}


def test_approximate_counts_within_bounds(spark, sf, enriched):
    news = spark.read.schema(SCHEMAS["news_items"]).parquet(os.path.join(sf, "news_items.parquet"))
    exact = {r["channel_code"]: r["n"] for r in news.groupBy("channel_code").agg(F.count_distinct("link").alias("n")).collect()}
    approx = {r["channel_code"]: r["links"] for r in S.approx_distinct_links(news).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]
    top = S.top_mentioned(enriched, 10).collect()
    counts = Counter(s for r in enriched.select("mentioned").collect() for s in r["mentioned"])
    assert all(counts[r["symbol"]] == r["items"] for r in top)
    kth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    must = {s for s, c in counts.items() if c >= 1.1 * kth}
    assert must <= {r["symbol"] for r in top}


def test_range_quantiles_rank_error(spark, sf):
    ticks = spark.read.schema(SCHEMAS["ticks"]).parquet(os.path.join(sf, "ticks.parquet"))
    got = {r["Company"]: r for r in S.approx_range_quantiles(ticks).collect()}
    vals = {}
    for r in ticks.distinct().where("High IS NOT NULL AND Low IS NOT NULL AND High > 0 AND Low > 0").collect():
        vals.setdefault(r["Company"], []).append((r["High"] - r["Low"]) / r["Low"])
    for c, v in vals.items():
        v.sort()
        n = len(v)
        assert got[c]["n"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, x in enumerate(v) if x == got[c][col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_validate_companies(spark):
    df = spark.createDataFrame([
        ("A.B", "A_B", "ok"), ("C", None, "c"), ("D.E", "D.E", None), ("F", "F", "a("), ("G", "G", "x|"),
        ("H", "H", "h*"),
    ], "symbol string, alias string, pattern string")
    got = {r["symbol"]: r["problems"] for r in validate_companies(df).collect()}
    assert got == {"C": ["no_alias"], "D.E": ["alias_mismatch", "no_pattern"], "F": ["bad_pattern"],
                   "G": ["empty_match"], "H": ["empty_match"]}


def test_feeds_to_news(spark):
    # Made-up feed documents for the test.
    ok = ('<?xml version="1.0"?><rss version="2.0"><channel><title>c</title>'
          '<item><title> A &amp; B </title><link>l1</link><description><![CDATA[<p>x &amp; y</p>]]></description>'
          '<pubDate>Tue, 05 Mar 2024 14:03:00 GMT</pubDate></item>'
          '<item><title>C</title><link>l2</link><description>&lt;b&gt;z&lt;/b&gt;</description></item>'
          '</channel></rss>')
    empty = '<rss version="2.0"><channel><title>c</title></channel></rss>'
    broken = '<rss version="2.0"><channel><item><title>A</title></item><item><tit'
    day = dt.date(2024, 3, 5)
    fetches = spark.createDataFrame(
        [("u1", day, ok), ("u1", day, ok), ("u2", day, empty), ("u1", day, broken), ("u1", day, None), ("u9", day, ok)],
        SCHEMAS["feed_fetches"])
    feeds = spark.createDataFrame([("u1", "x"), ("u1", "X"), ("u1", "x"), ("u2", "y")], SCHEMAS["feeds"])
    rows, errors = FD.feeds_to_news(fetches, feeds)
    got = sorted((r["title"], r["link"], r["description"], r["pubDate"], r["channel_code"]) for r in rows.collect())
    one = [(" A & B ", "l1", "<p>x &amp; y</p>", "Tue, 05 Mar 2024 14:03:00 GMT"), ("C", "l2", "<b>z</b>", None)]
    want = sorted([(*i, c) for i in one for c in ("X", "x")] * 2)
    assert got == want
    assert sorted(r["reason"] for r in errors.collect()) == ["malformed", "null_document", "unregistered"]


def test_fetch_error_summary(spark):
    day = dt.date(2024, 3, 5)
    errors = spark.createDataFrame([("u1", day, "malformed"), ("u1", day, "malformed"), ("u2", day, "unregistered")],
                                   "url string, day date, reason string")
    got = sorted(tuple(r) for r in FD.fetch_error_summary(errors).collect())
    assert got == [("u1", day, "malformed", 2), ("u2", day, "unregistered", 1)]


def test_weekly_channel_tone_matches_python(spark, enriched):
    got = {(r["channel_code"], r["week_start"]): r for r in S.sentiment_by_channel_week(enriched).collect()}
    groups = {}
    for r in enriched.select("channel_code", "day", "sentiment").collect():
        week = r["day"] - dt.timedelta(days=r["day"].weekday())
        groups.setdefault((r["channel_code"], week), []).append(r["sentiment"])
    assert set(got) == set(groups)
    for key, vals in groups.items():
        scores = [v for v in vals if v is not None]
        row = got[key]
        assert row["items"] == len(vals)
        if scores:
            assert row["mean_sentiment"] == pytest.approx(sum(scores) / len(scores))
            assert row["negative_share"] == pytest.approx(sum(v < 0 for v in scores) / len(scores))
        else:
            assert row["mean_sentiment"] is None and row["negative_share"] is None
