"""Price-side jobs over a folder of input tables: bars, returns, risk, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpress.operators import bars as B
from tickpress.operators import quality as Q
from tickpress.operators import returns as RT
from tickpress.operators import sessions
from tickpress.operators.newsstats import approx_range_quantiles as _range_quantiles
from tickpress.session import cut_lineage
from tickpress.sources.tables import read_table

DEFAULT_START = B.DEFAULT_START


def _ticks(spark, base):
    return read_table(spark, base, "ticks")


def daily_returns(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    return RT.daily_returns(B.daily_bars(_ticks(spark, base), start))


def shared_returns(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    """Daily returns over bars materialised once, for jobs that read them in several branches."""
    return RT.daily_returns(cut_lineage(B.daily_bars(_ticks(spark, base), start), spark))


def rolling_volatility_20d(spark: SparkSession, base: str) -> DataFrame:
    return RT.rolling_volatility(daily_returns(spark, base), 20)


def ewma_volatility(spark: SparkSession, base: str) -> DataFrame:
    return RT.ewma_volatility(daily_returns(spark, base))


def return_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return RT.return_correlation_matrix(shared_returns(spark, base))


def market_beta(spark: SparkSession, base: str) -> DataFrame:
    return RT.market_beta(shared_returns(spark, base))


def abnormal_volume_days(spark: SparkSession, base: str) -> DataFrame:
    return RT.abnormal_volume(B.daily_volume(_ticks(spark, base)))


def top_movers_daily(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return RT.top_movers(daily_returns(spark, base), k)


def intraday_vwap(spark: SparkSession, base: str) -> DataFrame:
    return B.intraday_vwap(_ticks(spark, base))


def five_minute_bars(spark: SparkSession, base: str) -> DataFrame:
    return B.five_minute_bars(_ticks(spark, base))


def gap_minutes(spark: SparkSession, base: str) -> DataFrame:
    return B.gap_minutes(_ticks(spark, base))


def corporate_actions(spark: SparkSession, base: str) -> DataFrame:
    return B.corporate_actions(_ticks(spark, base))


def split_adjusted_bars(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    ticks = _ticks(spark, base)
    return B.split_adjusted_bars(B.daily_bars(ticks, start), B.corporate_actions(ticks))


def tick_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.tick_quality_report(_ticks(spark, base), read_table(spark, base, "companies"))


def exchange_calendar(spark: SparkSession, base: str) -> DataFrame:
    return sessions.exchange_calendar(_ticks(spark, base), read_table(spark, base, "companies"))


def validate_companies(spark: SparkSession, base: str) -> DataFrame:
    return Q.validate_companies(read_table(spark, base, "companies"))


def run_validate_companies(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the flagged companies and their problem codes to the report table at ``out``."""
    report = validate_companies(spark, base)
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def poll_revision_stats(spark: SparkSession, base: str) -> DataFrame:
    return Q.poll_revision_stats(read_table(spark, base, "quote_polls"))


def approx_range_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return _range_quantiles(_ticks(spark, base))
