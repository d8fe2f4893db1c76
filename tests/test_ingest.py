import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tickpress.functions.timeparse import landing_time
from tickpress.operators import ingest as I
from tickpress.plans import ingest as jobs
from tickpress.sources.csv_history import land_ticks_csv, read_csv_history
from tickpress.sources.sinks import publish_version
from tickpress.sources.tables import SCHEMAS


def test_landing_time(spark):
    df = spark.createDataFrame(
        [("2024-01-08 09:30:00-05:00",), ("2024-03-11 09:30:00-04:00",), ("2024-01-08 09:30:00",),
         ("garbage",), (None,), ("2024-02-30 09:30:00+01:00",)], "d string")
    got = [r["t"] for r in df.select(landing_time(F.col("d")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 8, 15, 30), dt.datetime(2024, 3, 11, 15, 30), None, None, None, None]


def test_cursors_never_move_back(spark):
    cursors = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 10, 1)),
         ("A", dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 11, 1)),
         ("B", dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 10, 1))], SCHEMAS["cursors"])
    landed = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 9)), ("B", dt.datetime(2024, 1, 12)), ("C", dt.datetime(2024, 1, 3))],
        "Company string, Time timestamp")
    got = {r["Company"]: (r["cursor"], r["changed"]) for r in I.advance_cursors(cursors, landed).collect()}
    assert got == {"A": (dt.datetime(2024, 1, 10), False), "B": (dt.datetime(2024, 1, 12), True),
                   "C": (dt.datetime(2024, 1, 3), True)}
    status = {r["Company"]: r for r in I.cursor_status(cursors, "2024-01-10 00:01:00").collect()}
    assert status["A"]["moved_back"] is True and status["B"]["moved_back"] is False
    assert status["A"]["lag_seconds"] == 60
    empty = landed.limit(0)
    assert all(not r["changed"] for r in I.advance_cursors(cursors, empty).collect())


def test_increment_bounds_and_revisions(spark):
    companies = spark.createDataFrame([("A", "A", "a", "NAM", "A Inc")], SCHEMAS["companies"])
    cursors = spark.createDataFrame([("A", dt.datetime(2024, 1, 8, 15, 30), dt.datetime(2024, 1, 8, 16))],
                                    SCHEMAS["cursors"])
    p1, p2 = dt.datetime(2024, 1, 8, 15, 0), dt.datetime(2024, 1, 8, 15, 5)
    polls = spark.createDataFrame([
        ("A", p1, "2024-01-08 09:30:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),  # equal to cursor: dropped
        ("A", p1, "2024-01-08 09:31:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),  # revised later
        ("A", p2, "2024-01-08 09:31:00-05:00", 1.0, 2.0, 1.0, 1.5, 9.0, 0.0, 0.0),
        ("A", p2, "2024-01-08 09:32:00-05:00", 1.0, 1.0, 1.0, None, 1.0, 0.0, 0.0),  # tie: greatest Close
        ("A", p2, "2024-01-08 09:32:00-05:00", 1.0, 1.0, 1.0, 3.0, 1.0, 0.0, 0.0),
        ("A", p2, "2024-01-08 09:40:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),  # after as_of
        ("Z", p2, "2024-01-08 09:31:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),  # not configured
    ], SCHEMAS["quote_polls"])
    got = I.new_ticks(polls, cursors, companies, "2024-01-08 15:35:00").orderBy("Time").collect()
    assert [(r["Time"].minute, r["Close"], r["Volume"]) for r in got] == [(31, 1.5, 9.0), (32, 3.0, 1.0)]
    no_cursor = I.new_ticks(polls, cursors.limit(0), companies, "2024-01-08 15:35:00").count()
    assert no_cursor == 3


def test_ingest_rerun_lands_nothing_new(spark, sf, scratch):
    landing, log = f"{scratch}/landing", f"{scratch}/cursor_log"
    as_of = dt.datetime(2024, 4, 27)
    first = jobs.run_ingest_tick_increment(spark, sf, landing, log, as_of, dt.datetime(2024, 4, 27, 1))
    n1 = first.count()
    assert n1 > 0
    history = read_csv_history(spark, landing)
    assert history.count() == n1
    second = jobs.run_ingest_tick_increment(spark, sf, landing, log, as_of, dt.datetime(2024, 4, 27, 2))
    assert second.count() == 0
    assert read_csv_history(spark, landing).count() == n1
    logged = spark.read.parquet(log)
    assert logged.count() == first.select("Company").distinct().count()


def test_two_increments_equal_one_load(spark, sf, scratch):
    mid, end = dt.datetime(2024, 3, 15), dt.datetime(2024, 4, 27)
    log_a = f"{scratch}/log_a"
    a1 = jobs.run_ingest_tick_increment(spark, sf, f"{scratch}/a", log_a, mid, mid)
    a2 = jobs.run_ingest_tick_increment(spark, sf, f"{scratch}/a", log_a, end, end)
    one = jobs.ingest_tick_increment(spark, sf, end)
    cols = ["Company", "Time", "Close", "Volume"]
    assert_same_rows(rows_of_spark(a1.unionByName(a2), cols), rows_of_spark(one, cols))


def test_csv_round_trip_and_second_landing(spark, sf, scratch):
    ticks = spark.read.schema(SCHEMAS["ticks"]).parquet(os.path.join(sf, "ticks.parquet"))
    path = f"{scratch}/csv"
    land_ticks_csv(ticks, path)
    once = read_csv_history(spark, path)
    land_ticks_csv(ticks, path)
    twice = read_csv_history(spark, path)
    cols = once.columns
    assert_same_rows(rows_of_spark(once, cols), rows_of_spark(twice, cols), rel=0, abs_tol=0)
    expected = ticks.groupBy("Company", "Time").count().count()
    assert once.count() == expected
    sub = ticks.where(F.col("Time").cast("string").contains(".")).limit(5)
    sub_back = once.join(sub.select("Company", "Time"), ["Company", "Time"]).count()
    assert sub_back == sub.select("Company", "Time").distinct().count()


def test_backfill_slices_exclude_as_of_day(spark, sf):
    rows = jobs.backfill_tick_history(spark, sf, dt.datetime(2024, 4, 10, 12))
    days = rows.agg(F.min("slice_day"), F.max("slice_day")).first()
    assert days[0] >= dt.date(2024, 3, 13) and days[1] <= dt.date(2024, 4, 9)
    assert rows.groupBy("Company", "Time").count().where("count > 1").count() == 0


def test_publish_version_switches_table(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    publish_version(spark, a, "tickpress_versions_t", f"{scratch}/t")
    assert spark.table("tickpress_versions_t").count() == 1
    publish_version(spark, b, "tickpress_versions_t", f"{scratch}/t")
    assert sorted(r["x"] for r in spark.table("tickpress_versions_t").collect()) == [2, 3]


def test_upsert_replaces_keys(spark):
    hist = spark.createDataFrame([
        (dt.date(2024, 1, 8), "A", dt.datetime(2024, 1, 8, 15), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (dt.date(2024, 1, 8), "A", dt.datetime(2024, 1, 8, 15), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (dt.date(2024, 1, 8), "A", dt.datetime(2024, 1, 8, 15, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (dt.date(2024, 1, 8), "a", dt.datetime(2024, 1, 8, 15, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
    ], SCHEMAS["ticks"])
    inc = spark.createDataFrame([("A", dt.datetime(2024, 1, 8, 15, 1), dt.date(2024, 1, 8), 2.0, 2.0, 2.0, 2.0, 2.0, 0.0, 0.0)],
                                "Company string, Time timestamp, Date date, Open double, High double, Low double, "
                                "Close double, Volume double, Dividends double, Stock_Splits double")
    out = I.upsert_ticks(hist, inc).collect()
    assert len(out) == 4
    assert sorted((r["Company"], r["Time"].minute, r["Close"]) for r in out) == [
        ("A", 0, 1.0), ("A", 0, 1.0), ("A", 1, 2.0), ("a", 1, 1.0)]


def test_cursor_ties_on_written_at_are_not_moves_back(spark):
    w = dt.datetime(2024, 1, 10, 1)
    cursors = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 10), w), ("A", dt.datetime(2024, 1, 9), w),
         ("B", dt.datetime(2024, 1, 10), w), ("B", dt.datetime(2024, 1, 9), w + dt.timedelta(seconds=1))],
        SCHEMAS["cursors"])
    got = {r["Company"]: r["moved_back"] for r in I.cursor_status(cursors, "2024-01-11 00:00:00").collect()}
    assert got == {"A": False, "B": True}
