import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tickpress.operators import bars as B
from tickpress.operators import joins as J
from tickpress.operators import reports as R
from tickpress.plans import daily
from tickpress.sources.tables import SCHEMAS

D = dt.date(2024, 1, 9)


def T(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 9, h, m, s, us)


def _ticks(spark, rows):
    full = [(D, c, t, o, h, l, cl, 100.0, 0.0, 0.0) for c, t, o, h, l, cl in rows]
    return spark.createDataFrame(full, SCHEMAS["ticks"])


def test_daily_bar_tie_breaks_and_nulls(spark):
    rows = [
        ("A", T(10, 0), 5.0, 6.0, 4.0, 5.5),
        ("A", T(10, 0), None, 6.5, 3.9, 5.0),   # same earliest time: greatest non-null open wins
        ("A", T(11, 0), 7.0, 7.5, 6.5, None),   # latest time, close null here ...
        ("A", T(11, 0), 7.0, 7.5, 6.5, 7.2),    # ... but a tied row has one
        ("B", T(9, 0), None, 2.0, 1.0, 1.5),    # boundary open null on the only earliest row
        ("B", T(12, 0), 2.0, 2.5, 1.5, 2.2),
    ]
    df = _ticks(spark, rows)
    got = {r["Company"]: r for r in B.daily_bars(df.orderBy(F.rand(3)), "2024-01-01").collect()}
    assert (got["A"]["Open"], got["A"]["Close"], got["A"]["High"], got["A"]["Low"]) == (5.0, 7.2, 7.5, 3.9)
    assert got["B"]["Open"] is None and got["B"]["Close"] == 2.2


def test_daily_bars_independent_of_partitioning(spark, sf):
    ticks = spark.read.parquet(os.path.join(sf, "ticks.parquet"))
    a = rows_of_spark(B.daily_bars(ticks), ["Date", "Company", "High", "Open", "Close", "Low"])
    b = rows_of_spark(B.daily_bars(ticks.repartition(13).orderBy(F.rand(1))), ["Date", "Company", "High", "Open", "Close", "Low"])
    assert_same_rows(a, b)


def test_bar_news_join_equals_literal_or_join(spark, sf):
    bars = daily.daily_bars(spark, sf)
    enriched = daily.enriched_news(spark, sf).cache()
    got = J.bars_with_news(bars, enriched)
    # The join as first stated: same day, and the bar's company in the article's mention list.
    news = enriched.withColumnRenamed("day", "RssDate")
    literal = bars.join(
        news, (bars["Date"] == news["RssDate"]) & F.array_contains(news["mentioned"], bars["Company"]), "left"
    ).select(*got.columns)
    cols = got.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(literal, cols))


def test_bar_news_join_edge_cases(spark):
    bars = spark.createDataFrame(
        [(D, "A", 2.0, 1.0, 1.5, 0.5), (D, "B", 2.0, 1.0, 1.5, 0.5)],
        "Date date, Company string, High double, Open double, Close double, Low double",
    )
    enriched = spark.createDataFrame(
        [("t1", "l1", "A and B", "p", 0.5, ["A", "B"], D, "c1"),
         ("t2", "l2", "only C", "p", 0.0, ["C"], D, "c1"),
         ("t3", "l3", "A later", "p", 0.0, ["A"], dt.date(2024, 1, 10), "c1")],
        "title string, link string, description string, pubDate string, sentiment double, "
        "mentioned array<string>, day date, channel_code string",
    )
    rows = J.bars_with_news(bars, enriched).collect()
    assert sorted((r["Company"], r["link"]) for r in rows) == [("A", "l1"), ("B", "l1")]
    bars2 = bars.union(spark.createDataFrame([(D, "Z", 1.0, 1.0, 1.0, 1.0)], bars.schema))
    rows = J.bars_with_news(bars2, enriched).collect()
    z = [r for r in rows if r["Company"] == "Z"]
    assert len(z) == 1 and z[0]["link"] is None and z[0]["RssDate"] is None
    lost = J.news_without_bars(enriched, bars2).collect()
    assert sorted((r["symbol"], r["day"]) for r in lost) == [("A", dt.date(2024, 1, 10)), ("C", D)]


def test_panel_sizes_and_reports(spark, sf):
    panel = daily.price_sentiment_panel(spark, sf).cache()
    sentiment = daily.daily_sentiment(spark, sf)
    assert panel.count() == sentiment.count()
    assert panel.where(F.col("mention_count") <= 0).count() == 0
    day = panel.select(F.max("Date")).first()[0]
    top = R.most_mentioned(panel, day).collect()
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))
    counts = [(r["mention_count"], r["Company"]) for r in top]
    assert counts == sorted(counts)


def test_preview(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 0), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in R.preview(df, ["k", "v"], 3).collect()] == [("a", 1), ("a", 2), ("b", 1)]


def test_box_stats_example(spark):
    df = spark.createDataFrame([("X", v) for v in (1.0, 2.0, 4.0, 10.0)] + [("Y", 5.0)], "Company string, v double")
    got = {r["Company"]: r for r in R.box_stats(df, "Company", "v").collect()}
    x = got["X"]
    assert (x["n"], x["q1"], x["median"], x["q3"]) == (4, 1.75, 3.0, 5.5)
    assert (x["lower_whisker"], x["upper_whisker"], x["outliers"]) == (1.0, 10.0, 0)
    assert got["Y"]["iqr"] == 0.0 and got["Y"]["outliers"] == 0


def test_box_stats_outliers(spark):
    df = spark.createDataFrame([("X", float(v)) for v in (1, 2, 3, 4, 5, 100)], "Company string, v double")
    r = R.box_stats(df, "Company", "v").first()
    assert r["upper_whisker"] == 5.0 and r["outliers"] == 1


def test_correlation_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "a double, b double")
    r = R.correlation_report(df, "a", "b").first()
    assert r["n"] == 2 and r["correlation"] is None
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "a double, b double")
    r = R.correlation_report(df, "a", "b").first()
    assert r["n"] == 3 and r["correlation"] == pytest.approx(0.9933992677987828)
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert R.correlation_report(one, "a", "b").first()["correlation"] is None


def test_news_event_returns_as_of_matches_python(spark, sf):
    import bisect

    got = {(r["link"], r["published_at"], r["symbol"]): r for r in daily.news_event_returns(spark, sf).collect()}
    from tickpress.operators import returns as RT
    rets = RT.daily_returns(daily.daily_bars(spark, sf)).collect()
    by_company = {}
    for r in sorted(rets, key=lambda r: r["Date"]):
        by_company.setdefault(r["Company"], []).append((r["Date"], r["ret"]))
    assert got
    for (link, published, symbol), row in got.items():
        bars = by_company.get(symbol, [])
        dates = [d for d, _ in bars]
        i = bisect.bisect_left(dates, row["pub_date"])
        want_bar = bars[i] if i < len(bars) else (None, None)
        want_next = bars[i + 1] if i + 1 < len(bars) else (None, None)
        assert (row["bar_date"], row["ret_bar"]) == want_bar
        assert (row["next_date"], row["ret_next"]) == want_next
        assert row["pub_date"] == published.date()


def test_split_adjustment_and_actions(spark):
    def tick(day, h, o, div=0.0, split=0.0):
        return (dt.date(2024, 1, day), "A", dt.datetime(2024, 1, day, h), o, o, o, o, 1.0, div, split)

    ticks = spark.createDataFrame([
        tick(8, 10, 120.0), tick(9, 10, 60.0, split=2.0), tick(10, 10, 60.0), tick(11, 10, 20.0, div=0.5, split=3.0),
        tick(11, 11, 20.0, split=3.0),
    ], SCHEMAS["ticks"])
    actions = {(r["Date"].day, r["kind"]): (r["amount"], r["rows"], r["first_time"].hour)
               for r in B.corporate_actions(ticks).collect()}
    assert actions == {(9, "split"): (2.0, 1, 10), (11, "dividend"): (0.5, 1, 10), (11, "split"): (3.0, 2, 10)}
    bars = B.daily_bars(ticks, "2024-01-01")
    got = {r["Date"].day: (r["factor"], r["Close"]) for r in B.split_adjusted_bars(bars, B.corporate_actions(ticks)).collect()}
    assert got == {8: (6.0, 20.0), 9: (3.0, 20.0), 10: (3.0, 20.0), 11: (1.0, 20.0)}
