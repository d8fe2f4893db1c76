"""All news and prices here are made up for the tests."""

import datetime as dt

from tickpress.operators.sessions import exchange_calendar
from tickpress.operators.similarity import story_links
from tickpress.operators.stories import mover_headlines, story_clusters


def day(n):
    return dt.date(2024, 3, n)


def test_chain_of_near_copies_is_one_story(spark):
    pairs = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "y")], "link_a string, link_b string")
    news = spark.createDataFrame(
        [("a", "ch1", "Tue, 05 Mar 2024 14:03:00 GMT"), ("a", "ch2", None), ("b", "ch1", "Tue, 05 Mar 2024 12:00:00 GMT"),
         ("b", "ch1", "Tue, 05 Mar 2024 12:00:00 GMT"), ("c", "ch3", "2024-03-05T12:00:00Z"), ("x", "ch1", "never"),
         ("y", "ch1", ""), ("alone", "ch9", None)], "link string, channel_code string, pubDate string")
    found = {r.story: r[1:] for r in story_clusters(pairs, news).collect()}
    assert found == {"a": (["a", "b", "c"], 3, "b", dt.datetime(2024, 3, 5, 12)), "x": (["x", "y"], 1, None, None)}


def test_headlines_since_the_previous_bar(spark):
    movers = spark.createDataFrame([(day(4), 1, "AA", 0.5), (day(4), 2, "BB", 0.1)], "Date date, rank int, Company string, ret double")
    returns = spark.createDataFrame([("AA", day(4), day(1)), ("BB", day(4), day(1))], "Company string, Date date, prev_Date date")
    actions = spark.createDataFrame([("AA", day(4), "split"), ("BB", day(4), "dividend")], "Company string, Date date, kind string")
    news = spark.createDataFrame(
        [("l1", "t", 0.5, day(2), "c1", ["AA"]), ("l1", "t", None, day(3), "c2", ["AA", "CC"]), ("l2", None, 0.1, day(1), "c1", ["AA"]),
         ("l3", None, 0.1, day(5), "c1", ["BB"])],
        "link string, title string, sentiment double, day date, channel_code string, mentioned array<string>")
    found = sorted(tuple(r) for r in mover_headlines(movers, returns, actions, news).collect())
    assert found == [(day(4), 1, "AA", 0.5, True, "l1", "t", 0.5, day(2), 2), (day(4), 2, "BB", 0.1, False, None, None, None, None, 0)]


def test_calendar_tells_holidays_from_weekends(spark):
    open_days = [d for d in range(4, 30) if day(d).weekday() < 5 and d != 20]
    ticks = [("AA", day(d), dt.datetime(2024, 3, d, h)) for d in open_days for h in (15, 22)] + [("ZZ", day(9), dt.datetime(2024, 3, 9))]
    found = {r.date: r for r in exchange_calendar(
        spark.createDataFrame(ticks + ticks[:3], "Company string, Date date, Time timestamp"),
        spark.createDataFrame([("AA", "NAM"), ("BB", "EUR")], "symbol string, exchange string")).collect()}
    assert len(found) == 26 and {r.exchange for r in found.values()} == {"NAM"}
    assert found[day(20)].status == "holiday" and found[day(9)].status == "weekend" and found[day(9)].companies == 0
    assert tuple(found[day(4)])[2:] == ("open", 1, dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 4, 16))


def test_copies_are_tied_to_one_link(spark):
    text = "the same long story about a company and its very good year in markets abroad"
    rows = [(f"copy{i:03d}", text) for i in range(200)] + [("other1", text + " today"), ("other2", text + " today"), ("alone", "nothing like it at all")]
    news = spark.createDataFrame([("", link, t, None, "c", day(1)) for link, t in rows * 2],
                                 "title string, link string, description string, pubDate string, channel_code string, day date")
    links = story_links(news)
    assert links.count() == 201
    assert [len(r["links"]) for r in story_clusters(links, news).collect()] == [202]
