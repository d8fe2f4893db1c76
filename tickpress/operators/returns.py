"""Return and risk analytics over daily bars.

Daily bars are small: one row per company and trading day, so per-company
windows hold at most a few thousand rows. Cross-company statistics avoid
pairing rows per day: matrix products over dates handle blocks of companies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpress.operators.bars import DAILY_BARS_SQL
from tickpress.session import cut_lineage

EWMA_DECAY = 0.94


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return from each company's previous bar (gaps skipped)."""
    w = Window.partitionBy("Company").orderBy("Date")
    prev_close = F.lag("Close").over(w)
    out = bars.select(
        "Company", "Date", "Close",
        F.lag("Date").over(w).alias("prev_Date"),
        prev_close.alias("prev_Close"),
    )
    ratio = F.try_divide(F.col("Close"), F.col("prev_Close"))
    return out.withColumns({
        "ret": F.when(F.col("prev_Close") != 0, ratio - 1),
        "log_ret": F.when((F.col("Close") > 0) & (F.col("prev_Close") > 0), F.log(ratio)),
    })


def rolling_volatility(returns: DataFrame, bars: int = 20) -> DataFrame:
    """Sample deviation of log returns over the last ``bars`` bars, when all are present."""
    w = Window.partitionBy("Company").orderBy("Date").rowsBetween(-(bars - 1), 0)
    n = F.count("log_ret").over(w)
    return returns.select(
        "Company", "Date",
        n.cast("int").alias("n_obs"),
        F.when(n == bars, F.stddev_samp("log_ret").over(w)).alias(f"vol_{bars}d"),
    )


def ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Exponentially weighted volatility, updated bar by bar.

    The variance starts at the first squared log return and then follows
    v = decay * v + (1 - decay) * r^2, in one pass over a company's bars: one row per
    trading day, a few thousand at most.
    """
    def update(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Date")
        variance = (rows["log_ret"] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
        return rows.assign(ewma_vol=np.sqrt(variance))

    return returns.where(F.col("log_ret").isNotNull()).select("Company", "Date", "log_ret").groupBy(
        "Company").applyInPandas(update, "Company string, Date date, log_ret double, ewma_vol double")


# Companies in a block; one task correlates two blocks.
PAIR_BLOCK = 256
# Variance below this share of the mean square is rounding error of a constant series.
CONSTANT = 1e-12


def _correlations(min_days: int):
    """Correlation of each pair of companies in two blocks, from masked Gram sums of their dates."""
    def correlate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        wide = rows.pivot(index="Date", columns=["block", "Company"], values="ret").sort_index(axis=1)
        blocks, names = (wide.columns.get_level_values(i).to_numpy() for i in (0, 1))
        values = wide.to_numpy(np.float64)
        known = ~np.isnan(values)
        centred = values - np.nanmean(values, axis=0)
        centred[~known | (np.abs(centred) <= 1e-14 * np.abs(values))] = 0.0
        mask = known.astype(np.float64)
        n = mask.T @ mask
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = centred.T @ mask / n  # of the row's company over the common days
            square = (centred ** 2).T @ mask / n
            variance = square - mean ** 2
            variance[variance <= CONSTANT * square] = np.nan
            found = (centred.T @ centred / n - mean * mean.T) / np.sqrt(variance * variance.T)
        once = names[:, None] < names[None, :]
        if low != high:
            once = (blocks[:, None] != blocks[None, :]) & once
        i, j = np.nonzero(once & (n >= min_days))
        correlation = pd.Series(found[i, j]).astype(object).where(~np.isnan(found[i, j]), None)
        return pd.DataFrame({"symbol_a": names[i], "symbol_b": names[j], "n": n[i, j].astype(np.int64),
                             "correlation": correlation})

    return correlate


def return_correlation_matrix(returns: DataFrame, min_days: int = 20, block: int = PAIR_BLOCK) -> DataFrame:
    """Pearson correlation of daily returns for every company pair with enough common days.

    Companies are hashed into blocks, and each pair of blocks is one group: its size
    depends on the trading days, not on the number of companies. A pair is computed
    once, by matrix products over the dates of both blocks. Returns are centred before
    squares are taken; a series that is constant over the common days gives null.
    """
    known = cut_lineage(returns.where(F.col("ret").isNotNull()).select("Company", "Date", "ret"))
    blocks = -(-known.select("Company").distinct().count() // block) or 1
    own = F.pmod(F.xxhash64("Company"), F.lit(blocks)).cast("int")
    paired = known.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return paired.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        _correlations(min_days), "symbol_a string, symbol_b string, n bigint, correlation double")


def market_beta(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Beta of each company's return to the equal-weighted mean return of its dates.

    Every company in the input gets a row; one without any return has n = 0.
    """
    market = returns.where(F.col("ret").isNotNull()).groupBy("Date").agg(F.avg("ret").alias("mkt"))
    joined = returns.join(market, "Date", "left")
    own_days_mkt = F.when(F.col("ret").isNotNull(), F.col("mkt"))
    agg = joined.groupBy("Company").agg(
        F.count("ret").alias("n"),
        F.covar_pop("ret", "mkt").alias("_cov"),
        F.var_pop(own_days_mkt).alias("_var"),
    )
    return agg.select(
        "Company", "n",
        F.when((F.col("n") >= min_days) & (F.col("_var") > 0), F.try_divide("_cov", "_var")).alias("beta"),
    )


def abnormal_volume(volume: DataFrame, lookback: int = 20, threshold: float = 3.0) -> DataFrame:
    """Days whose volume is ``threshold`` sample deviations above the previous ``lookback`` days."""
    w = Window.partitionBy("Company").orderBy("Date").rowsBetween(-lookback, -1)
    stats = volume.select(
        "Company", "Date", "volume",
        F.count("volume").over(w).alias("_n"),
        F.avg("volume").over(w).alias("mean_20"),
        F.stddev_samp("volume").over(w).alias("sd_20"),
    )
    z = (F.col("volume") - F.col("mean_20")) / F.col("sd_20")
    return (
        stats.where((F.col("_n") == lookback) & (F.col("sd_20") > 0))
        .withColumn("z", z)
        .where(F.col("z") >= threshold)
        .select("Company", "Date", "volume", "mean_20", "sd_20", "z")
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute returns of each date, ties by Company."""
    w = Window.partitionBy("Date").orderBy(F.abs("ret").desc(), F.col("Company"))
    ranked = returns.where(F.col("ret").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("Date", "rank", "Company", "ret")


# Reference SQL (DuckDB dialect) stating each result from its definition.

DAILY_RETURNS_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
r AS (SELECT "Company", "Date", "Close", lag("Date") OVER w AS "prev_Date", lag("Close") OVER w AS "prev_Close"
      FROM bars WINDOW w AS (PARTITION BY "Company" ORDER BY "Date"))
SELECT *, CASE WHEN "prev_Close" <> 0 THEN "Close" / "prev_Close" - 1 END AS ret,
       CASE WHEN "Close" > 0 AND "prev_Close" > 0 THEN ln("Close" / "prev_Close") END AS log_ret
FROM r
"""

ROLLING_VOLATILITY_20D_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL})
SELECT "Company", "Date", CAST(count(log_ret) OVER w AS INTEGER) AS n_obs,
       CASE WHEN count(log_ret) OVER w = 20 THEN stddev_samp(log_ret) OVER w END AS vol_20d
FROM r WINDOW w AS (PARTITION BY "Company" ORDER BY "Date" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MARKET_BETA_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
m AS (SELECT "Date", avg(ret) AS mkt FROM r WHERE ret IS NOT NULL GROUP BY "Date"),
j AS (SELECT r."Company", r.ret, CASE WHEN r.ret IS NOT NULL THEN m.mkt END AS mkt
      FROM r LEFT JOIN m USING ("Date"))
SELECT "Company", count(ret) AS n,
       CASE WHEN count(ret) >= 20 AND var_pop(mkt) > 0 THEN covar_pop(ret, mkt) / var_pop(mkt) END AS beta
FROM j GROUP BY "Company"
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL),
k AS (SELECT "Date", CAST(row_number() OVER (PARTITION BY "Date" ORDER BY abs(ret) DESC, "Company") AS INTEGER) AS rank,
             "Company", ret FROM r)
SELECT * FROM k WHERE rank <= 5
"""

ABNORMAL_VOLUME_DAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
v AS (SELECT "Company", "Date", coalesce(sum("Volume"), 0.0) AS volume FROM d GROUP BY "Company", "Date"),
s AS (SELECT *, count(volume) OVER w AS n, avg(volume) OVER w AS mean_20, stddev_samp(volume) OVER w AS sd_20
      FROM v WINDOW w AS (PARTITION BY "Company" ORDER BY "Date" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT "Company", "Date", volume, mean_20, sd_20, (volume - mean_20) / sd_20 AS z
FROM s WHERE n = 20 AND sd_20 > 0 AND (volume - mean_20) / sd_20 >= 3
"""

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE ret IS NOT NULL)
SELECT a."Company" AS symbol_a, b."Company" AS symbol_b, count(*) AS n,
       CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a."Date" = b."Date" AND a."Company" < b."Company"
GROUP BY a."Company", b."Company" HAVING count(*) >= 20
"""
