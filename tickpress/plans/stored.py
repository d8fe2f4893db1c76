"""Jobs that store their results and return what readers then find.

Each function writes into a fresh folder under the shared checkpoint directory, or
into ``out``, by the same steps as a scheduled run, and reads the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress.operators import bars as B
from tickpress.operators import ingest as I
from tickpress.operators import joins as J
from tickpress.operators.versions import row_changes
from tickpress.plans import daily, ingest, messages, news, prices
from tickpress.session import cut_lineage, work_dir
from tickpress.sources.csv_history import read_csv_history
from tickpress.sources.sinks import overwrite_partitioned, overwrite_table, publish_version
from tickpress.sources.tables import read_table


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns, types and order of the rows written to it."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _landed(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Landed tick history at the companies and times of ``rows``; earlier runs may have landed more."""
    return read_csv_history(spark, path).join(rows.select("Company", "Time"), ["Company", "Time"], "left_semi")


def enrich_news(spark: SparkSession, base: str, day=None, out: str | None = None) -> DataFrame:
    """Stores enriched news by day and channel: one fetch ``day``, or the whole table anew."""
    out = out or work_dir(spark, "enriched-news")
    if day is None:
        rows = news.enrich_news(spark, base)
        overwrite_partitioned(rows, out, ["day", "channel_code"])
    else:
        rows = news.run_enrich_news(spark, base, out, day)
    found = _read(spark, out, rows)
    return found if day is None else found.where(F.col("day") == F.lit(day).cast("date"))


def reprocess_news_days(spark: SparkSession, base: str, from_day=news.DEFAULT_REPROCESS_FROM,
                        to_day=news.DEFAULT_REPROCESS_TO, out: str | None = None) -> DataFrame:
    """Stores the enriched news of a range of days anew and returns those days."""
    out = out or work_dir(spark, "enriched-news")
    rows = news.run_reprocess_news_days(spark, base, out, from_day, to_day)
    return _read(spark, out, rows).where(F.col("day").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date")))


def build_daily_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the bar-news table and both daily summaries; returns the bar-news rows."""
    paths = daily.run_build_daily_tables(spark, base, out or work_dir(spark, "daily-tables"))
    return spark.read.parquet(paths["bars_with_news"]).drop("partition_by_date", "partition_by_company")


def ingest_tick_increment(spark: SparkSession, base: str, as_of=ingest.DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Lands the increment as CSV by company, moves the cursors and returns the landed rows."""
    out = out or work_dir(spark, "increment")
    rows = ingest.run_ingest_tick_increment(spark, base, f"{out}/ticks", f"{out}/cursors", as_of, as_of)
    return rows if rows.isEmpty() else _landed(spark, f"{out}/ticks", rows).select(*rows.columns)


def advance_cursors(spark: SparkSession, base: str, as_of=ingest.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Appends the moved cursors to the cursor log; returns every company's cursor as the log then has it."""
    out = out or work_dir(spark, "cursors")
    before = ingest.cursors_with_log(spark, base, out)
    moved = I.advance_cursors(before, ingest.ingest_tick_increment(spark, base, as_of))
    I.cursor_log_rows(moved, as_of).write.mode("append").parquet(out)
    log = I.current_cursors(ingest.cursors_with_log(spark, base, out))
    known = I.current_cursors(read_table(spark, base, "cursors")).withColumnRenamed("cursor", "old")
    return log.join(known, "Company", "left").select(
        "Company", "cursor", (F.col("old").isNull() | (F.col("cursor") > F.col("old"))).alias("changed"))


def backfill_tick_history(spark: SparkSession, base: str, as_of=ingest.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Lands company-day slices as CSV, raises the cursors and returns the landed rows."""
    out = out or work_dir(spark, "backfill")
    rows = ingest.run_backfill_tick_history(spark, base, f"{out}/ticks", f"{out}/cursors", as_of, as_of)
    if rows.isEmpty():
        return rows
    return _landed(spark, f"{out}/ticks", rows).withColumnRenamed("Date", "slice_day").select(*rows.columns)


def upsert_tick_history(spark: SparkSession, base: str, as_of=ingest.DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Replaces a catalog table of tick history by its merge with the increment, in one commit; returns it.

    Without a ``table``, the job makes one for the run and takes it out of the catalog again.
    """
    root = work_dir(spark, "tick-history")
    name = table or f"tick_history_{root.rpartition('-')[2]}"
    if not spark.catalog.tableExists(name):
        publish_version(spark, read_table(spark, base, "ticks"), name, root)
    increment = cut_lineage(ingest.ingest_tick_increment(spark, base, as_of))
    version = ingest.run_upsert_tick_history(spark, spark.table(name), increment, name, root)
    if table is None:
        # The table only points at its files, which stay.
        spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(version)


def feeds_to_news(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Appends fetched items to the raw news store, and unusable documents to an error table."""
    out = out or work_dir(spark, "feeds")
    rows, _ = news.run_feeds_to_news(spark, base, f"{out}/news", f"{out}/errors")
    return _read(spark, f"{out}/news", rows)


def quarantine_bad_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores usable ticks and rejected messages apart; returns the rejects."""
    out = out or work_dir(spark, "messages")
    messages.run_quarantine(spark, base, f"{out}/ticks", f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def window_corrections(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes the live windows that late messages changed and returns them."""
    return messages.run_window_corrections(spark, base, "parquet", {"path": out or work_dir(spark, "corrections")})


def validate_companies(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the report on flagged companies and returns it."""
    return prices.run_validate_companies(spark, base, out or work_dir(spark, "company-report"))


def publish_ticks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publishes every tick as a message without a key; returns the published values."""
    out = out or work_dir(spark, "tick-topic")
    messages.run_publish_ticks(spark, base, "parquet", {"path": out})
    return spark.read.parquet(out)


# The stored tables of a nightly run, by name.
NIGHTLY_TABLES = ("enriched_news", "bar_news", "daily_sentiment", "daily_spreads")


def nightly_refresh(spark: SparkSession, base: str, database: str = "nightly") -> DataFrame:
    """Rebuilds the daily tables of catalog ``database``, each from the one before; returns row counts by day.

    Every run computes the tables from the whole input and replaces them, so late input
    and reruns lead to the same tables as a single run. A database that does not exist is
    made in the shared checkpoint directory.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{work_dir(spark, database)}'")
    enriched, bar_news, sentiment, spreads = (f"`{database}`.{name}" for name in NIGHTLY_TABLES)

    def store(rows: DataFrame, name: str, *by: str) -> DataFrame:
        rows = rows.hint("rebalance", *by) if by else rows
        rows.write.partitionBy(*by).mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)

    stored_news = store(news.enrich_news(spark, base), enriched, "day")
    stored_bars = store(J.bars_with_news(daily.shared_bars(spark, base), stored_news), bar_news, "Date")
    store(J.daily_sentiment(stored_bars), sentiment)
    store(B.daily_spreads(stored_bars.select(*J.BAR_COLUMNS).distinct()), spreads)

    panel = J.price_sentiment_panel(spark.table(spreads), spark.table(sentiment))
    counts = {"enriched": spark.table(enriched).select("day"), "bars": spark.table(spreads).select(F.col("Date").alias("day")),
              "bar_news": spark.table(bar_news).select(F.col("Date").alias("day")),
              "with_news": panel.select(F.col("Date").cast("date").alias("day"))}
    found = None
    for name, days in counts.items():
        rows = days.groupBy("day").agg(*[F.count(F.lit(1) if n == name else F.lit(None)).alias(n) for n in counts])
        found = rows if found is None else found.unionByName(rows)
    # Counted now, as the next run replaces the tables.
    return cut_lineage(found.groupBy("day").agg(*[F.sum(n).alias(n) for n in counts]))


def nightly_changes(spark: SparkSession, base: str, as_of=ingest.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Rows of the stored bar-news table that a nightly run adds and removes once new bars have landed.

    Stores the table as it was and as it is with the increment merged into tick history, and
    compares the two as stored. Readers can bring a copy up to date without loading it again.
    """
    out = out or work_dir(spark, "bar-news-versions")
    ticks = read_table(spark, base, "ticks")
    enriched = cut_lineage(daily.enriched_news(spark, base))
    increment = cut_lineage(ingest.ingest_tick_increment(spark, base, as_of))
    versions = []
    for name, history in (("before", ticks), ("after", I.upsert_ticks(ticks, increment))):
        rows = J.bars_with_news(cut_lineage(B.daily_bars(history)), enriched)
        overwrite_table(rows, f"{out}/{name}")
        versions.append(_read(spark, f"{out}/{name}", rows))
    return row_changes(*versions)
