"""Parsing of the time texts found in provider answers, messages and feeds.

Each parser accepts a precise form, checked with a regular expression first,
and gives null for anything else, so malformed input never raises under ANSI
mode. Results are UTC instants independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing clock is the exchange wall clock plus this many hours.
LANDING_SHIFT_HOURS = 6

# yyyy-MM-dd HH:mm:ss followed by a UTC offset such as -05:00.
PROVIDER_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})[+-]\d{2}:\d{2}$"
# Message time: date, space or T, time, optional fraction, optional Z.
MESSAGE_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)Z?$"
# A decimal number, optionally signed, with optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# RFC 822 style feed date: weekday, day, English month, year, time, zone.
RFC822_TIME = r"^[A-Za-z]{3}, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}:\d{2}:\d{2}) (GMT|UTC|[+-]\d{4})$"
# ISO 8601 with a Z or +hh:mm offset.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$"

# English month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _utc_wall_clock(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' as a UTC wall clock."""
    return F.try_to_timestamp(F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def landing_time(datetime_text: Column, hours: int = LANDING_SHIFT_HOURS) -> Column:
    """Provider bar time text to the landing clock: wall clock plus ``hours``; offset dropped."""
    wall = F.regexp_extract(datetime_text, PROVIDER_TIME, 1)
    parsed = F.when(datetime_text.rlike(PROVIDER_TIME), _utc_wall_clock(wall))
    return parsed + F.make_dt_interval(F.lit(0), F.lit(hours))


def landing_clock(instant: Column, time_zone: Column, hours: int = LANDING_SHIFT_HOURS) -> Column:
    """A UTC instant on the landing clock of an exchange: its wall clock plus ``hours``."""
    return F.from_utc_timestamp(instant, time_zone) + F.make_dt_interval(F.lit(0), F.lit(hours))


def message_time(text: Column) -> Column:
    """Message ``time`` text to a UTC timestamp, or null."""
    t = text
    ok = t.rlike(MESSAGE_TIME)
    day = F.regexp_extract(t, MESSAGE_TIME, 1)
    clock = F.regexp_extract(t, MESSAGE_TIME, 2)
    frac = F.regexp_extract(clock, r"(\.\d+)$", 1)
    # Spark keeps microseconds; longer fractions are cut to six digits.
    whole = F.regexp_replace(clock, r"\.\d+$", "")
    micro = F.when(frac == "", F.lit("")).otherwise(F.substring(F.rpad(frac, 7, "0"), 1, 7))
    return F.when(ok, _utc_wall_clock(F.concat(day, F.lit(" "), whole, micro)))


def decimal_number(text: Column) -> Column:
    """Text to double when it is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def feed_time(text: Column) -> Column:
    """Feed publication date text to a UTC instant, or null.

    Accepts 'EEE, dd MMM yyyy HH:mm:ss Z' (weekday ignored, zone GMT, UTC or
    +hhmm) and ISO 'yyyy-MM-ddTHH:mm:ss' with Z or +hh:mm. Surrounding white
    space is ignored.
    """
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])
    mon = F.try_element_at(months, F.initcap(F.regexp_extract(t, RFC822_TIME, 2)))
    zone = F.regexp_extract(t, RFC822_TIME, 5)
    offset = F.when(zone.isin("GMT", "UTC"), F.lit("Z")).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    )
    rfc_iso = F.concat(
        F.regexp_extract(t, RFC822_TIME, 3), F.lit("-"), mon, F.lit("-"),
        F.lpad(F.regexp_extract(t, RFC822_TIME, 1), 2, "0"), F.lit("T"),
        F.regexp_extract(t, RFC822_TIME, 4), offset,
    )
    iso = F.concat(F.regexp_extract(t, ISO_TIME, 1), F.regexp_extract(t, ISO_TIME, 2))
    fmt = F.lit(ISO_OFFSET_FORMAT)
    return (
        F.when(t.rlike(RFC822_TIME) & mon.isNotNull(), F.try_to_timestamp(rfc_iso, fmt))
        .when(t.rlike(ISO_TIME), F.try_to_timestamp(iso, fmt))
    )
