import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickpress.operators.news import parse_day
from tickpress.plans import daily, news


def test_day_argument_is_validated():
    assert parse_day("2024-03-05") == dt.date(2024, 3, 5)
    for bad in ("2024-3-5", "05/03/2024", "2024-02-30", "x"):
        with pytest.raises(ValueError):
            parse_day(bad)


def test_enrich_rerun_replaces_only_that_day(spark, sf, scratch):
    out = f"{scratch}/enriched"
    d1, d2 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    news.run_enrich_news(spark, sf, out, d1)
    news.run_enrich_news(spark, sf, out, d2)
    first = spark.read.parquet(out)
    counts = {r["day"]: r["count"] for r in first.groupBy("day").count().collect()}
    news.run_enrich_news(spark, sf, out, d1)
    again = {r["day"]: r["count"] for r in spark.read.parquet(out).groupBy("day").count().collect()}
    assert again == counts and set(counts) == {d1, d2}
    assert counts[d1] == news.enrich_news(spark, sf, d1).count()


def test_reprocess_equals_day_by_day(spark, sf):
    rng = news.reprocess_news_days(spark, sf, "2024-03-04", "2024-03-06")
    days = [news.enrich_news(spark, sf, d) for d in ("2024-03-04", "2024-03-05", "2024-03-06")]
    union = days[0].unionByName(days[1]).unionByName(days[2])
    cols = ["title", "link", "description", "pubDate", "sentiment", "day", "channel_code"]
    assert sorted(map(tuple, rng.select(*cols).collect()), key=str) == sorted(map(tuple, union.select(*cols).collect()), key=str)


def test_build_daily_tables_rerun(spark, sf, scratch):
    out = f"{scratch}/daily"
    paths = daily.run_build_daily_tables(spark, sf, out)
    sizes = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    daily.run_build_daily_tables(spark, sf, out)
    assert {k: spark.read.parquet(p).count() for k, p in paths.items()} == sizes
    assert sizes["daily_sentiment"] == daily.daily_sentiment(spark, sf).count()
    assert sizes["daily_spreads"] == daily.daily_bars(spark, sf).count()
    written = spark.read.parquet(paths["bars_with_news"])
    assert {"partition_by_date", "partition_by_company"} <= set(written.columns)
    assert written.where(F.col("partition_by_company") != F.col("Company")).count() == 0


def test_validation_report_written(spark, sf, scratch):
    from tickpress.plans import prices

    out = prices.run_validate_companies(spark, sf, f"{scratch}/report")
    assert out.columns == ["symbol", "problems"]
    assert out.count() == prices.validate_companies(spark, sf).count()
