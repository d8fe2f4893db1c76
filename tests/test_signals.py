"""Jobs that relate articles to prices, against reference SQL, a plain search and hand-worked cases."""

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over, rows_of_spark
from tickpress.operators import bars as B
from tickpress.operators import bursts as BU
from tickpress.operators import signals as SG
from tickpress.operators.articles import article_mentions, published
from tickpress.operators.impact import news_intraday_impact
from tickpress.operators.versions import apply_changes, row_changes
from tickpress.plans import daily, signals, stored
from tickpress.session import cut_lineage
from tickpress.sources.tables import read_table

T = dt.datetime.fromisoformat


@pytest.fixture(scope="module")
def mentions(spark, sf):
    return cut_lineage(article_mentions(published(read_table(spark, sf, "news_items")), read_table(spark, sf, "companies")))


def searched(articles, zones, bars):
    """Moves after each article, by search in each company's list of bars."""
    by_company = defaultdict(list)
    for company, bucket, close in sorted(b for b in bars if b[2] is not None):
        by_company[company].append((bucket + dt.timedelta(minutes=5), close))
    for link, at, symbol in set(articles):
        out = [None] * 6
        if symbol in zones:
            clock = at.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zones[symbol])).replace(tzinfo=None) + dt.timedelta(hours=6)
            own = by_company[symbol]
            ends = [end for end, _ in own]
            i = bisect_right(ends, clock)
            if i:
                out[:2] = own[i - 1][0] - dt.timedelta(minutes=5), own[i - 1][1]
                for k, minutes in enumerate((5, 15, 30, 60), 2):
                    j = bisect_right(ends, clock + dt.timedelta(minutes=minutes))
                    out[k] = own[j - 1][1] / out[1] - 1 if j > i and out[1] else None
        yield (link, at, symbol, *out)


def test_impact_equals_a_plain_search(spark, sf, mentions):
    found = signals.news_intraday_impact(spark, sf)
    bars = B.five_minute_bars(read_table(spark, sf, "ticks")).select("Company", "bucket", "close")
    zones = {r.symbol: r.time_zone for r in signals._zones(spark, sf).collect()}
    want = list(searched(rows_of_spark(mentions, mentions.columns), zones, rows_of_spark(bars, bars.columns)))
    assert sum(r[5] is not None for r in want) > 20
    assert_same_rows(rows_of_spark(found, found.columns), want)


def test_impact_at_the_edges(spark):
    bars = [("A", T("2024-03-11 23:50"), 10.0), ("A", T("2024-03-11 23:55"), 11.0), ("A", T("2024-03-12 00:10"), 12.0),
            ("A", T("2024-03-12 00:15"), None), ("A", T("2024-03-20 09:00"), 20.0), ("Z", T("2024-03-01 09:00"), 0.0),
            ("Z", T("2024-03-01 09:05"), 1.0)]
    zones = {"A": "America/New_York", "Z": "Asia/Riyadh", "N": "Europe/Paris"}
    # On the landing clock, two hours later: one minute before and exactly at the end of a bar, the
    # next day, a week without bars, before the first bar and long after the last.
    articles = [(f"a{i}", T(t), "A") for i, t in enumerate((
        "2024-03-11 21:54", "2024-03-11 21:55", "2024-03-11 22:01", "2024-03-15 10:00", "2024-03-11 12:00", "2024-05-01 10:00"))]
    articles += [("z", T("2024-03-01 00:06"), "Z"), ("n", T("2024-03-01 00:06"), "N"), ("u", T("2024-03-01 00:06"), "U")] * 2
    found = news_intraday_impact(
        spark.createDataFrame(articles, "link string, published_at timestamp, symbol string"),
        spark.createDataFrame(list(zones.items()), "symbol string, time_zone string"),
        spark.createDataFrame(bars, "Company string, bucket timestamp, close double"))
    rows = rows_of_spark(found, found.columns)
    assert_same_rows(rows, list(searched(articles, zones, bars)))
    by_link = {r[0]: r[3:] for r in rows}
    assert by_link["a1"][:2] == (T("2024-03-11 23:50"), 10.0)
    assert by_link["a1"][2:] == pytest.approx((0.1, 0.1, 0.2, 0.2))
    assert by_link["a3"] == (T("2024-03-12 00:10"), 12.0, None, None, None, None)
    assert by_link["z"] == (T("2024-03-01 09:00"), 0.0, None, None, None, None)


def test_backtest_equals_sql(spark, sf):
    tables = {"daily_sentiment": daily.daily_sentiment(spark, sf), "daily_bars": daily.daily_bars(spark, sf),
              "corporate_actions": B.corporate_actions(read_table(spark, sf, "ticks"))}
    found = signals.sentiment_backtest(spark, sf)
    cols, want = duckdb_over(tables, SG.SENTIMENT_BACKTEST_SQL)
    assert cols == found.columns and len(want) > 40
    assert_same_rows(rows_of_spark(found, cols), want)


def backtest(spark, closes, tones, ratios=()):
    day = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(10)]
    found = SG.sentiment_backtest(
        spark.createDataFrame([(day[i], c, t) for i, c, t in tones], "Date date, Company string, mean_sentiment double"),
        spark.createDataFrame([(day[i], c, p) for c, prices in closes.items() for i, p in enumerate(prices)],
                              "Date date, Company string, Close double"),
        spark.createDataFrame([(c, day[i], "split", r) for c, i, r in ratios],
                              "Company string, Date date, kind string, amount double"))
    return [(day.index(r.Date), *r[1:]) for r in found.orderBy("Date").collect()]


def test_growth_survives_losses_and_ignores_the_future(spark):
    closes = {"A": [10.0, 11.0, 0.0, 5.0, 6.0], "B": [10.0, 10.0, 40.0, 10.0, 10.0], "C": [4.0, 2.0, 2.0, None, 1.0]}
    tones = [(0, "A", 0.5), (0, "C", 0.2), (1, "B", -0.3), (1, "A", 0.4), (2, "B", -1e-8), (2, "C", 0.1), (3, "A", -0.1), (3, "B", 0.1)]
    found = backtest(spark, closes, tones, [("C", 1, 2.0)])
    # The short sale of a price that quadruples loses three times the stake, and the sign of what is left.
    assert [r[:3] for r in found] == [(1, 2, 0), (2, 0, 1), (4, 1, 1)]
    assert [r[6] for r in found] == pytest.approx([1.05, 1.05 * -2, 1.05 * -2 * 0.8])
    earlier = backtest(spark, {c: p[:3] for c, p in closes.items()}, tones[:4], [("C", 1, 2.0)])
    later = backtest(spark, closes, tones, [("C", 1, 2.0), ("A", 4, 3.0), ("B", 3, 7.0)])
    assert found[:2] == earlier == later[:2]


@pytest.mark.parametrize("min_events", [20, 1])
def test_term_returns_equal_sql(spark, sf, min_events):
    tables = {"news_event_returns": daily.news_event_returns(spark, sf),
              "corporate_actions": B.corporate_actions(read_table(spark, sf, "ticks")),
              "lexicon": read_table(spark, sf, "lexicon"), "link_terms": SG.link_terms(read_table(spark, sf, "news_items"))}
    found = signals.term_returns(spark, sf, min_events)
    cols, want = duckdb_over(tables, SG.TERM_RETURNS_SQL, min_events=min_events)
    assert cols == found.columns and len(want) > 50
    assert_same_rows(rows_of_spark(found, cols), want, abs_tol=1e-8)


def test_term_returns_by_hand(spark):
    events = [("a", "X", 1, 0.1), ("b", "X", 1, 0.1), ("c", "X", 1, -0.2), ("c", "Y", 1, 0.4), ("d", "X", 2, 9.0), ("d", "X", 1, None)]
    day = {i: dt.date(2024, 3, i) for i in (1, 2)}
    news = [("a", "Profit<b>s</b> PROFITS up"), ("b", "profits &amp; up"), ("c", "up"), ("c", "down"), ("c", None), ("d", "profits"), (None, "up")]
    found = SG.term_returns(
        spark.createDataFrame([(link, s, day[d], r) for link, s, d, r in events], "link string, symbol string, bar_date date, ret_bar double"),
        spark.createDataFrame([("X", day[2], "split", 2.0), ("X", day[1], "dividend", 1.0)], "Company string, Date date, kind string, amount double"),
        spark.createDataFrame(news, "link string, description string"),
        spark.createDataFrame([("up", "polarity", 0.5), ("down", "negator", -0.5)], "word string, kind string, weight double"), 2)
    got = {r.term: (r.events, r.mean_ret, r.lift, r.t, r.weight) for r in found.collect()}
    assert got.keys() == {"profits", "up", "down"}
    assert got["profits"] == (2, pytest.approx(0.1), pytest.approx(0), None, None)
    assert got["up"] == (4, pytest.approx(0.1), pytest.approx(0), pytest.approx(0, abs=1e-9), 0.5)
    assert got["down"] == (2, pytest.approx(0.1), pytest.approx(0), pytest.approx(0, abs=1e-9), None)


def test_bursts_and_halts_equal_sql(spark, sf, mentions):
    names = ("ticks", "companies", "exchanges")
    tables = {name: read_table(spark, sf, name) for name in names} | {"news_mentions": mentions}
    bursts, halts = BU.news_bursts(mentions), signals.suspected_halts(spark, sf)
    for found, sql in ((bursts, BU.NEWS_BURSTS_SQL), (halts, BU.SUSPECTED_HALTS_SQL)):
        cols, want = duckdb_over(tables, sql)
        assert cols == found.columns and len(want) > 10
        assert_same_rows(rows_of_spark(found, cols), want)


def test_a_long_burst_meets_each_pause_once(spark):
    articles = [(f"l{i}", T("2024-03-04 08:00") + dt.timedelta(hours=2 * i), "A") for i in range(40)]
    ticks = [("A", (t := T("2024-03-04 10:00") + dt.timedelta(days=d, minutes=m)).date(), t, 2.0, 4.0)
             for d in range(5) for m in (0, 9, 20, 30)] * 2
    found = BU.suspected_halts(
        BU.price_pauses(spark.createDataFrame(ticks, "Company string, Date date, Time timestamp, Open double, Close double")),
        BU.news_bursts(spark.createDataFrame(articles, "link string, published_at timestamp, symbol string")),
        spark.createDataFrame([("A", "UTC")], "symbol string, time_zone string")).orderBy("pause_start").collect()
    assert [(r.pause_start.day, r.pause_start.minute, r.links, r.jump) for r in found] == [(d, 9, 40, -0.5) for d in (5, 6, 7)]


def test_row_changes_count_repeated_rows(spark):
    def version(*rows):
        return spark.createDataFrame(list(rows), "a string, b string, x double")

    old = version(("p", None, 1.0), ("p", None, 1.0), (None, "p", 1.0), ("same", "s", None), ("gone", "g", 0.0), ("zero", "z", 0.0))
    new = version(("p", None, 1.0), (None, "p", 1.0), (None, "p", 1.0), ("same", "s", None), ("new", "n", 2.0), ("new", "n", 2.0), ("zero", "z", -0.0))
    changes = row_changes(old, new)
    assert sorted((tuple(r) for r in changes.collect()), key=repr) == sorted([
        ("removed", 1, "p", None, 1.0), ("added", 1, None, "p", 1.0), ("removed", 1, "gone", "g", 0.0), ("added", 2, "new", "n", 2.0)], key=repr)
    after = apply_changes(old, changes)
    assert row_changes(after, new).isEmpty() and row_changes(new, new).isEmpty()


def test_nightly_changes_lead_to_the_new_version(spark, sf, scratch):
    changes = stored.nightly_changes(spark, sf, out=scratch)
    before, after = (spark.read.parquet(f"{scratch}/{name}") for name in ("before", "after"))
    built = daily.build_daily_tables(spark, sf)
    assert_same_rows(rows_of_spark(before, before.columns), rows_of_spark(built, before.columns))
    assert changes.where("change = 'added'").count() > 0 and changes.where("change = 'removed'").count() > 0
    assert row_changes(apply_changes(before, changes), after).isEmpty()
    assert changes.where(F.col("copies") < 1).isEmpty()
    assert stored.nightly_changes(spark, sf, as_of=dt.datetime(2020, 1, 1)).isEmpty()
