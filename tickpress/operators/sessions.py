"""Trading sessions of the exchanges, derived from tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.functions.timeparse import LANDING_SHIFT_HOURS


def exchange_calendar(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per exchange and calendar date between its first and last tick.

    A date without ticks is a ``holiday`` if the exchange is open on at least half of the
    dates with its weekday, else ``weekend``. Session hours are on the exchange's wall clock.
    """
    wall_clock = F.col("Time") - F.make_dt_interval(hours=F.lit(LANDING_SHIFT_HOURS))
    # By company first: a company with a large share of the ticks is folded before the join.
    traded = ticks.groupBy("Company", "Date").agg(F.min(wall_clock).alias("first"), F.max(wall_clock).alias("last"))
    home = companies.select(F.col("symbol").alias("Company"), "exchange")
    sessions = traded.join(home, "Company").groupBy("exchange", F.col("Date").alias("date")).agg(
        F.count(F.lit(1)).alias("companies"), F.min("first").alias("first_tick"), F.max("last").alias("last_tick"))
    dates = sessions.groupBy("exchange").agg(F.min("date").alias("a"), F.max("date").alias("b")).select(
        "exchange", F.explode(F.sequence("a", "b")).alias("date"))
    days = dates.join(sessions, ["exchange", "date"], "left").withColumn("weekday", F.weekday("date"))
    usual = days.groupBy("exchange", "weekday").agg(F.avg(F.col("companies").isNotNull().cast("double")).alias("open_share"))
    return days.join(usual, ["exchange", "weekday"]).select(
        "exchange", "date",
        F.when(F.col("companies").isNotNull(), "open").when(F.col("open_share") >= 0.5, "holiday").otherwise("weekend").alias("status"),
        F.coalesce("companies", F.lit(0).cast("long")).alias("companies"), "first_tick", "last_tick")
