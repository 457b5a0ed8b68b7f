"""Exchange sessions that are missing from the stored bars, as ranges to download again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.landed import read_landed
from .ingest import STORED_BARS_SQL, bad_row, watchlist_rows, with_symbol


def numbered_dates(sessions: DataFrame, others: DataFrame) -> DataFrame:
    """Every date with ``place``, the number of sessions up to it, and whether it is one itself.

    One row per calendar date, so one task can number them.
    """
    dates = sessions.select("date", F.lit(1).alias("session")).unionByName(others.select("date", F.lit(0).alias("session")))
    up_to = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dates.groupBy("date").agg(F.max("session").alias("session"))
            .withColumn("place", F.sum("session").over(up_to)))


def missing_sessions(landed: DataFrame, watchlist: DataFrame, macro: DataFrame, exchange: str = "nifty50") -> DataFrame:
    """One row per unbroken run of sessions for which a watchlist symbol has no stored bar.

    The exchange was open on the dates that the index ``exchange`` has rows for.
    A symbol is expected from its first stored bar on; one without any, from the
    first stored bar of all. ``quarantined`` counts the missing sessions whose
    landed rows couldn't be stored. Sessions are numbered, so a gap is a jump in
    the numbers of a symbol's bars, and no list of all expected rows is made.
    """
    days = (watchlist_rows(with_symbol(landed), watchlist).groupBy("symbol", "date")
            .agg(F.max((~bad_row()).cast("int")).alias("stored")))
    sessions = macro.filter(F.col("instrument") == exchange).select("date").distinct()
    calendar = numbered_dates(sessions, landed.select("date").distinct()).checkpoint()
    last = sessions.count()

    days = days.join(F.broadcast(calendar), "date")
    before = F.min(F.when(F.col("stored") == 1, F.col("place") - F.col("session")))  # sessions before the first bar
    starts = (watchlist.select("symbol").distinct().join(days.groupBy("symbol").agg(before.alias("own")), "symbol", "left")
              .crossJoin(F.broadcast(days.agg(before.alias("all"))))
              .select("symbol", F.coalesce("own", "all").alias("start")).filter("start IS NOT NULL"))
    ends = starts.select("symbol", F.explode(F.array("start", F.lit(last + 1).cast("long"))).alias("place"), F.lit(1).alias("stored"))
    held = (days.filter("session = 1").join(starts, "symbol").filter("place > start")
            .select("symbol", "place", "stored").unionByName(ends))

    by_place = Window.partitionBy("symbol").orderBy("place")
    runs = (held.withColumn("run", F.sum("stored").over(by_place)).groupBy("symbol", "run")
            .agg(F.min("place").alias("bar"), F.count_if(F.col("stored") == 0).alias("quarantined"))
            .withColumn("next", F.lead("bar").over(Window.partitionBy("symbol").orderBy("run"))))
    named = calendar.filter("session = 1")
    first = named.select((F.col("place") - 1).alias("bar"), F.col("date").alias("first_date"))
    final = named.select((F.col("place") + 1).alias("next"), F.col("date").alias("last_date"))
    return (runs.filter("next > bar + 1").join(F.broadcast(first), "bar").join(F.broadcast(final), "next")
            .select("symbol", "first_date", "last_date", (F.col("next") - F.col("bar") - 1).alias("sessions"), "quarantined"))


def missing_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_sessions(*(read_landed(spark, root, t) for t in ("daily_bars", "watchlist", "macro_closes")))


# Every expected session of every symbol, without those that have a stored bar, in unbroken runs.
MISSING_SESSIONS_SQL = f"""
WITH b AS ({STORED_BARS_SQL}),
s AS (SELECT date, row_number() OVER (ORDER BY date) AS n
      FROM (SELECT DISTINCT date FROM macro_closes WHERE instrument = 'nifty50') d),
f AS (SELECT w.symbol, coalesce(min(b.date), (SELECT min(date) FROM b)) AS first
      FROM watchlist w LEFT JOIN b ON b.symbol = w.symbol GROUP BY w.symbol),
m AS (SELECT f.symbol, s.date, s.n, s.n - row_number() OVER (PARTITION BY f.symbol ORDER BY s.n) AS run
      FROM f JOIN s ON s.date >= f.first
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = f.symbol AND b.date = s.date)),
l AS (SELECT DISTINCT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') AS symbol, date FROM daily_bars)
SELECT m.symbol, min(m.date) AS first_date, max(m.date) AS last_date, count(*) AS sessions, count(l.symbol) AS quarantined
FROM m LEFT JOIN l ON l.symbol = m.symbol AND l.date = m.date GROUP BY m.symbol, m.run
"""
