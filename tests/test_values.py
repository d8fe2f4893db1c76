"""News statistics against results worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from tickpress.operators import events as EV
from tickpress.operators import newsstats as S

ENRICHED = ("title string, link string, description string, pubDate string, sentiment double, "
            "mentioned array<string>, day date, channel_code string")


def day(n):
    return dt.date(2024, 3, n)


def enriched(spark):
    return spark.createDataFrame([
        ("a", "l1", "Oil prices rise, oil up", "2024-03-01T10:00:00Z", 0.5, ["AA", "BB"], day(1), "c1"),
        ("b", "l2", "oil falls", "2024-03-02T10:00:00Z", -0.5, ["AA"], day(4), "c2"),
        ("c", "l3", "GOLD falls at no time", "never", None, ["AA"], day(4), "c2"),
        (None, None, None, None, None, [], day(4), "c3"),
    ], ENRICHED)


def test_first_mention_per_company(spark):
    assert {tuple(r) for r in S.first_mention_per_company(enriched(spark)).collect()} == {
        ("AA", day(1), day(4), 3, 2), ("BB", day(1), day(1), 1, 1)}


def test_trending_terms_count_items_once(spark):
    lexicon = spark.createDataFrame([("rise",)], "word string")
    assert sorted(tuple(r) for r in S.trending_terms(enriched(spark), lexicon, 2).collect()) == [
        (day(1), 1, "oil", 1), (day(1), 2, "prices", 1), (day(4), 1, "falls", 2), (day(4), 2, "gold", 1)]


def returns(spark):
    rows = [("AA", day(1), None, None), ("AA", day(4), day(1), 0.1), ("AA", day(5), day(4), 0.3), ("AA", day(6), day(5), -0.2),
            ("CC", day(1), None, None)]
    return spark.createDataFrame(rows, "Company string, Date date, prev_Date date, ret double")


def test_tone_against_the_next_bar(spark):
    tone = spark.createDataFrame([(day(1), "AA", 0.1), (day(4), "AA", 0.3), (day(5), "AA", -0.2), (day(6), "AA", 0.9), (day(1), "CC", 0.5)],
                                 "Date date, Company string, mean_sentiment double")
    found = {r.Company: (r.n, r.correlation) for r in EV.sentiment_next_day_return(tone, returns(spark)).collect()}
    assert found == {"AA": (3, pytest.approx(1.0)), "CC": (0, None)}


def test_mentions_against_volume(spark):
    bars = returns(spark).select("Date", "Company")
    tone = spark.createDataFrame([(day(4), "AA", 2), (day(5), "AA", 4)], "Date date, Company string, mention_count long")
    volume = spark.createDataFrame([("AA", day(1), 10.0), ("AA", day(4), 20.0), ("AA", day(5), 30.0), ("AA", day(6), 10.0), ("CC", day(1), 5.0)],
                                   "Company string, Date date, volume double")
    found = {r.Company: (r.n, r.correlation) for r in EV.mention_volume_correlation(bars, tone, volume).collect()}
    assert found == {"AA": (4, pytest.approx(1.0)), "CC": (1, None)}


def test_every_dated_mention_has_its_return(spark):
    found = {(r.link, r.symbol): (r.bar_date, r.ret_bar, r.next_date, r.ret_next)
             for r in EV.news_event_returns(enriched(spark), returns(spark)).collect()}
    assert found == {("l1", "AA"): (day(1), None, day(4), 0.1), ("l1", "BB"): (None, None, None, None),
                     ("l2", "AA"): (day(4), 0.1, day(5), 0.3)}
