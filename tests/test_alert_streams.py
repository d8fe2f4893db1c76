"""Streams of alerts: final results, order of arrival, and restarts of every stream job."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tickpress.operators.articles import article_mentions, published
from tickpress.sources.tables import read_table
from tickpress.streaming.alerts import join_runs

T = dt.datetime.fromisoformat


def mentions(spark, base):
    return article_mentions(published(read_table(spark, base, "news_items")), read_table(spark, base, "companies"))


def table_in_two(spark, base, folder, name, time):
    """The older half of a table by ``time`` (a list with a value for each row), and the rest, in file order."""
    rows = pq.read_table(os.path.join(base, f"{name}.parquet"))
    order = sorted(range(len(rows)), key=lambda i: (time[i] is not None, time[i]))
    middle = time[order[len(order) // 2]]
    cut = next(n for n, i in enumerate(order) if time[i] is not None and time[i] >= middle)
    os.makedirs(f"{folder}/{name}.parquet")
    return [rows.take(pa.array(part)) for part in (order[:cut], order[cut:])]


def batches(spark, folder, schema, *parts):
    """One file for each part, to be read in turn."""
    os.makedirs(folder, exist_ok=True)
    for rows in parts:
        n = len(os.listdir(folder))
        path = f"{folder}/part-{n:03d}.parquet"
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


NEWS = "title string, link string, description string, pubDate string, channel_code string, day date"


def item(link, at, text="Velorix"):
    return ("", link, text, T(at).strftime("%a, %d %b %Y %H:%M:%S GMT"), "c", T(at).date())


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame([("VLX", "VLX", "Velorix", "NAM", "Velorix")], "symbol string, alias string, pattern string, exchange string, name string")


def test_runs_of_ticks():
    assert join_runs([(0, 5, False), (15, 20, False), (31, 31, False)], 10) == [(0, 20, False), (31, 31, False)]
    assert join_runs([(0, 5, True), (20, 25, True), (14, 14, False)], 10) == [(0, 25, True)]
    assert join_runs([(0, 5, True), (6, 9, False)], 10) == [(0, 9, False)]
    assert join_runs([(0, 9, False), (3, 9, True), (1, 2, True)], 10) == [(0, 9, True)]
