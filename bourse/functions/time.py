"""Exchange-local times and feed timestamps.

All stored timestamps are UTC instants. The exchange runs at a fixed offset, so
local wall time is the instant shifted by that offset; no clock or machine zone
is ever consulted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange session bounds (local wall time) and the exchange's UTC offset.
SESSION_START = "09:15"
SESSION_END = "15:30"
EXCHANGE_OFFSET = "+05:30"


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset.lstrip("+-").split(":")
    return sign * (int(hh) * 3600 + int(mm) * 60)


def _hhmm_micros(text: str) -> int:
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return ((parts[0] * 60 + parts[1]) * 60 + parts[2]) * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts, offset: str = EXCHANGE_OFFSET) -> Column:
    """Microseconds since the epoch, in exchange wall time."""
    return F.unix_micros(_col(ts)) + F.lit(_offset_seconds(offset) * 1_000_000)


def local_time_of_day(ts, offset: str = EXCHANGE_OFFSET) -> Column:
    """Microseconds since local midnight."""
    return F.pmod(local_micros(ts, offset), F.lit(86_400_000_000))


def local_date(ts, offset: str = EXCHANGE_OFFSET) -> Column:
    """Exchange-local calendar date of a UTC instant."""
    days = F.floor(local_micros(ts, offset) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session's zone."""
    return local_date(ts, "+00:00")


def in_session(ts, start: str = SESSION_START, end: str = SESSION_END,
               offset: str = EXCHANGE_OFFSET) -> Column:
    """True when the local time of day lies in [start, end], to the microsecond.

    There is no weekday or holiday test, as in the exchange-hours check this
    replaces.
    """
    tod = local_time_of_day(ts, offset)
    return tod.between(F.lit(_hhmm_micros(start)), F.lit(_hhmm_micros(end)))


def parse_feed_time(text) -> Column:
    """RSS date ``Day, DD Mon YYYY HH:MM:SS ZONE`` to a UTC instant.

    The weekday is ignored. ZONE is ``GMT``, ``UT``, ``Z`` or a ``+HHMM`` /
    ``-HHMM`` offset. Anything else gives NULL.
    """
    c = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    pattern = r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})\s+(GMT|UT|Z|[+-]\d{4})$"
    day = F.regexp_extract(c, pattern, 1)
    mon = F.regexp_extract(c, pattern, 2)
    year = F.regexp_extract(c, pattern, 3)
    hh = F.regexp_extract(c, pattern, 4)
    mi = F.regexp_extract(c, pattern, 5)
    ss = F.regexp_extract(c, pattern, 6)
    zone = F.regexp_extract(c, pattern, 7)
    matched = c.rlike(pattern)
    # Only the date is parsed, so the session's zone has no say in the instant.
    date = F.try_to_timestamp(F.format_string("%s-%s-%02d 12", year, F.initcap(mon), day.cast("int")),
                              F.lit("yyyy-MMM-dd HH")).cast("date")
    clock = [part.cast("int") for part in (hh, mi, ss)]
    valid = date.isNotNull() & (clock[0] < 24) & (clock[1] < 60) & (clock[2] < 60)
    offset_s = F.when(zone.isin("GMT", "UT", "Z"), F.lit(0)).otherwise(
        (F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
        * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 4, 2).cast("int") * 60))
    seconds = F.unix_date(date).cast("long") * 86_400 + clock[0] * 3600 + clock[1] * 60 + clock[2]
    return F.when(matched & valid, F.timestamp_seconds(seconds - offset_s))
