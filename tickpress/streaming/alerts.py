"""Alerts for companies whose live ticks stop while their exchange goes on trading."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickpress.operators.messages import DECODE_TICK_MESSAGES_SQL
from tickpress.streaming.ticks import DEFAULT_DELAY, decoded_ticks

SILENCE_MINUTES = 10
# Companies of one exchange are dealt over so many groups, so that a busy exchange spreads.
GROUPS = 32
MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
# Ticks older than this behind the watermark change nothing any more.
KEPT = 2 * DAY

ALERT = "company_name string, last_time timestamp, exchange string"
STATE = ("company array<string>, start array<long>, end array<long>, raised array<boolean>, "
         "day array<long>, latest array<long>")
RUNS = "exchange string, part int, company_name string, start long, end long, seen timestamp"


def _condense(groups: int, slot: int):
    """Ticks to the first and last of each company and time slot, and the latest of each exchange and day.

    A silence can't lie inside a slot, so nothing else matters. The latest ticks go to all groups
    of the exchange, without a company.
    """
    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            if rows.empty:
                continue
            time = rows["micros"]
            runs = time.groupby([rows["exchange"], rows["part"], rows["company_name"], time // slot]).agg(
                start="min", end="max").reset_index(["exchange", "part", "company_name"])
            latest = time.groupby([rows["exchange"], time // DAY]).max().rename("end").reset_index("exchange")
            clock = latest.assign(part=[range(groups)] * len(latest), company_name=None, start=latest["end"]).explode("part")
            both = pd.concat([runs, clock])[["exchange", "part", "company_name", "start", "end"]]
            both["seen"] = pd.to_datetime(both["end"], unit="us", utc=True)
            yield pa.RecordBatch.from_pandas(both, pa.schema({
                "exchange": pa.string(), "part": pa.int32(), "company_name": pa.string(), "start": pa.int64(),
                "end": pa.int64(), "seen": pa.timestamp("us", "UTC")}), preserve_index=False)

    return condense


def join_runs(runs: list[tuple[int, int, bool]], silence: int) -> list[tuple[int, int, bool]]:
    """Runs of ticks (start, end, alert raised at the end) that are no more than ``silence`` apart become one."""
    joined: list[tuple[int, int, bool]] = []
    for start, end, raised in sorted(runs):
        if joined and start <= joined[-1][1] + silence:
            first, last, before = joined.pop()
            joined.append((first, max(end, last), (raised and end >= last) or (before and last >= end)))
        else:
            joined.append((start, end, raised))
    return joined


def _raise_alerts(silence: int):
    """State function of one group of companies: their runs of ticks, and the latest tick of the exchange by day."""
    def alert(key, batches, state):
        exchange = key[0]
        runs, latest = {}, {}
        if state.exists:
            company, start, end, raised, day, last = state.get
            for c, *run in zip(company, start, end, raised):
                runs.setdefault(c, []).append(tuple(run))
            latest = dict(zip(day, last))
        horizon = state.getCurrentWatermarkMs() * 1000 - KEPT
        for rows in batches:
            rows = rows[rows["end"] >= horizon]
            clock = rows["company_name"].isna()
            for time in rows.loc[clock, "end"]:
                latest[time // DAY] = max(time, latest.get(time // DAY, time))
            for c, own in rows[~clock].groupby("company_name"):
                found = [(int(s), int(e), False) for s, e in zip(own["start"], own["end"])]
                runs[c] = join_runs(runs.get(c, []) + found, silence)
        alerts, kept = [], []
        for c, own in runs.items():
            for start, end, raised in own:
                if not raised and latest.get(end // DAY, 0) > end + silence:
                    alerts.append((c, end))
                    raised = True
                if end >= horizon:
                    kept.append((c, start, end, raised))
        days = [(int(d), int(t)) for d, t in latest.items() if t >= horizon]
        state.update((*([run[i] for run in kept] for i in range(4)), [d for d, _ in days], [t for _, t in days]))
        if alerts:
            yield pd.DataFrame({"company_name": [c for c, _ in alerts],
                                "last_time": pd.to_datetime([t for _, t in alerts], unit="us"), "exchange": exchange})

    return alert


def stream_silence_alerts(messages: DataFrame, companies: DataFrame, minutes: int = SILENCE_MINUTES,
                          groups: int = GROUPS, delay: str = DEFAULT_DELAY) -> DataFrame:
    """One alert for each tick of a company after which it is silent for ``minutes`` and its exchange is not.

    The exchange must have a later tick on the same day, so the close of trading raises no
    alert. Each exchange is judged by its own ticks, since their clocks run hours apart. A
    late message may fill a silence that was already reported; it never repeats an alert.
    """
    known = companies.select(F.col("symbol").alias("company_name"), "exchange")
    ticks = decoded_ticks(messages, keep=()).join(known, "company_name").select(
        "exchange", F.pmod(F.hash("company_name"), F.lit(groups)).alias("part"), "company_name",
        F.unix_micros("time").alias("micros"))
    silence = minutes * MINUTE
    runs = ticks.mapInArrow(_condense(groups, silence // 2), RUNS).withWatermark("seen", delay)
    return runs.groupBy("exchange", "part").applyInPandasWithState(
        _raise_alerts(silence), ALERT, STATE, "append", GroupStateTimeout.NoTimeout)


# Reference SQL (DuckDB dialect): every silence in the whole topic.
STREAM_SILENCE_ALERTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT d.company_name, c.exchange, d.time
  FROM ({DECODE_TICK_MESSAGES_SQL}) d JOIN companies c ON c.symbol = d.company_name WHERE d.time IS NOT NULL),
n AS (
  SELECT *, lead(time) OVER (PARTITION BY company_name ORDER BY time) AS next,
         max(time) OVER (PARTITION BY exchange, CAST(time AS DATE)) AS latest FROM t)
SELECT company_name, time AS last_time, exchange FROM n
WHERE latest > time + INTERVAL 10 MINUTE AND (next IS NULL OR next > time + INTERVAL 10 MINUTE)
"""
