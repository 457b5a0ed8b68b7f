"""Market context from macro instruments: close panel, returns and features.

Macro data has a fixed size (a handful of instruments, one row per trading
day), so its date-ordered windows run on one small partition and its feature
table, one row per calendar date, is safe to broadcast to the bar-sized joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_missing, safe_return
from ..operators import indicators as ind
from ..sources.landed import read_landed

# The four instruments the direction model uses, by stored name, with the
# feature each one's daily return feeds.
MODEL_INSTRUMENTS = ["nifty50", "usd_inr", "crude_oil", "sp500"]
RETURN_FEATURE = {"nifty50": "nifty_pct", "usd_inr": "usd_change",
                  "crude_oil": "oil_change", "sp500": "sp500_change"}
INDEX = "nifty50"


def require_rows(df: DataFrame, min_rows: int, what: str) -> DataFrame:
    """``df`` itself; a batch with fewer than ``min_rows`` rows, or none, is an error."""
    if len(df.take(min_rows)) < min_rows:
        raise ValueError(f"{what}: fewer than {min_rows} rows")
    return df


def valid_closes(macro: DataFrame, instruments=MODEL_INSTRUMENTS, by: tuple[str, ...] = ()) -> DataFrame:
    """One valid close per (instrument, date): NULL and NaN dropped, the largest kept."""
    return (macro.filter(F.col("instrument").isin(instruments) & ~is_missing("close"))
            .groupBy(*by, "instrument", "date").agg(F.max("close").alias("close")))


def close_panel(macro: DataFrame, instruments=MODEL_INSTRUMENTS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per date with any valid close; one close column per instrument.

    ``by`` names columns that keep several panels apart.
    """
    return (valid_closes(macro, instruments, by)
            .groupBy(*by, "date").pivot("instrument", instruments).agg(F.first("close"))
            .select(*by, "date", *[F.col(i).cast("double").alias(i) for i in instruments]))


def panel_long(panel: DataFrame, instruments=MODEL_INSTRUMENTS) -> DataFrame:
    """Unpivot the panel: one row per (instrument, panel date), close NULL on holes."""
    return panel.unpivot("date", instruments, "instrument", "close").select("instrument", "date", "close")


def panel_returns(macro: DataFrame) -> DataFrame:
    """Plain and carried-over-holes daily returns of each instrument on the union calendar."""
    long = panel_long(close_panel(macro))
    r = ind.pct_change(long, "close", "ret_plain", key="instrument")
    return ind.pct_change_padded(r, "close", "ret_padded", key="instrument")


def _features_frame(per_date: DataFrame) -> DataFrame:
    cols = ["nifty_pct", "nifty_rsi", "nifty_trend", "usd_change", "oil_change", "sp500_change"]
    out = per_date
    for c in cols:
        default = F.lit(0) if c == "nifty_trend" else F.lit(0.0)
        out = out.withColumn(c, F.coalesce(F.col(c), default))
    return out.select("date", *[F.col(c).cast("int" if c == "nifty_trend" else "double").alias(c) for c in cols])


def macro_features(macro: DataFrame, min_rows: int = 10) -> DataFrame:
    """Market context per date, each instrument computed on its own calendar.

    Returns use each instrument's own previous close; an instrument without the
    date contributes 0. Nifty's RSI and 50-session trend carry Nifty's latest
    earlier value over its holes. Remaining NULLs become 0.
    """
    valid = require_rows(valid_closes(macro), min_rows, "macro batch")
    own = ind.pct_change(valid, "close", "ret", key="instrument")
    own = ind.rsi(own, "close", 14, "adjusted", "rsi", key="instrument")
    own = ind.sma(own, "close", 50, "sma", key="instrument")
    own = ind.trend_flag(own, "close", "sma", "trend")
    per_date = own.groupBy("date").agg(
        *[F.max(F.when(F.col("instrument") == i, F.col("ret"))).alias(RETURN_FEATURE[i])
          for i in MODEL_INSTRUMENTS],
        F.max(F.when(F.col("instrument") == INDEX, F.struct("rsi", "trend"))).alias("__nifty"))
    # Carry Nifty's latest values over its holes: one small date-ordered window.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_date = (per_date.withColumn("__nifty", F.last("__nifty", ignorenulls=True).over(w))
                .withColumn("nifty_rsi", F.col("__nifty.rsi"))
                .withColumn("nifty_trend", F.col("__nifty.trend")))
    return _features_frame(per_date)


def macro_features_union(macro: DataFrame) -> DataFrame:
    """Market context on the union calendar, where other markets' days leave holes.

    Returns carry the last close over holes; Nifty's RSI counts every union
    date as a row (changes touching a hole add nothing); the trend needs all of
    the last 50 union rows present, so one hole forces 0 for 50 rows.
    """
    long = panel_long(close_panel(macro))
    r = ind.pct_change_padded(long, "close", "ret", key="instrument")
    nifty = r.filter(F.col("instrument") == INDEX)
    nifty = ind.rsi(nifty, "close", 14, "adjusted", "nifty_rsi", key="instrument")
    nifty = ind.sma(nifty, "close", 50, "sma", key="instrument")
    nifty = nifty.withColumn("nifty_trend", F.when(F.col("close") > F.col("sma"), 1).otherwise(0))
    per_date = r.groupBy("date").agg(
        *[F.max(F.when(F.col("instrument") == i, F.col("ret"))).alias(RETURN_FEATURE[i])
          for i in MODEL_INSTRUMENTS])
    per_date = per_date.join(nifty.select("date", "nifty_rsi", "nifty_trend"), "date", "left")
    return _features_frame(per_date)


def macro_snapshots(macro: DataFrame, dates: DataFrame, months: int = 6, min_closes: int = 15) -> DataFrame:
    """Latest return, RSI and trend per ``as_of`` of ``dates`` and model instrument, over the trailing months.

    An instrument with fewer than ``min_closes`` valid closes in the window, or
    absent, gets the neutral ``(0.0, 50.0, 0)``. Always one row per date and
    instrument. ``dates`` has one row per calendar date at most.
    """
    key = ["as_of", "instrument"]
    kept = valid_closes(macro).join(F.broadcast(dates), (F.col("date") > F.add_months("as_of", -months))
                                    & (F.col("date") <= F.col("as_of")))
    t = ind.pct_change(kept, "close", "pct_change", key=key)
    t = ind.rsi(t, "close", 14, "adjusted", "rsi", key=key)
    t = ind.sma(t, "close", 50, "sma", key=key)
    t = ind.trend_flag(t, "close", "sma", "trend")
    last = t.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("pct_change", "rsi", "trend"), "date").alias("l"))
    names = dates.select("as_of", F.explode(F.array(*map(F.lit, MODEL_INSTRUMENTS))).alias("instrument"))
    ok = F.col("n") >= min_closes
    return (names.join(last, key, "left")
            .select("as_of", "instrument",
                    F.when(ok, F.col("l.pct_change")).otherwise(F.lit(0.0)).alias("pct_change"),
                    F.when(ok, F.col("l.rsi")).otherwise(F.lit(50.0)).alias("rsi"),
                    F.when(ok, F.col("l.trend")).otherwise(F.lit(0)).cast("int").alias("trend")))


def macro_snapshot(macro: DataFrame, as_of=None, months: int = 6, min_closes: int = 15) -> DataFrame:
    """``macro_snapshots`` of one date, by default the newest in ``macro``."""
    date = F.max("date") if as_of is None else F.lit(as_of).cast("date")
    return macro_snapshots(macro, macro.agg(date.alias("as_of")), months, min_closes).drop("as_of")


def macro_close_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return close_panel(read_landed(spark, root, "macro_closes"))


def macro_panel_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_returns(read_landed(spark, root, "macro_closes"))


def macro_features_job(spark: SparkSession, root: str) -> DataFrame:
    return macro_features(read_landed(spark, root, "macro_closes"))


def macro_features_union_job(spark: SparkSession, root: str) -> DataFrame:
    return macro_features_union(read_landed(spark, root, "macro_closes"))


def macro_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return macro_snapshot(read_landed(spark, root, "macro_closes"))


# ---------------------------------------------------------------------------
# The macro tables stated in SQL (DuckDB dialect), used to check the jobs.

VALID_CLOSES_SQL = """
SELECT instrument, date, max(close) AS close FROM macro_closes
WHERE instrument IN ('nifty50', 'usd_inr', 'crude_oil', 'sp500')
  AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'NaN')
GROUP BY instrument, date
"""

MACRO_CLOSE_PANEL_SQL = f"""
SELECT date,
  max(CASE WHEN instrument = 'nifty50' THEN close END) AS nifty50,
  max(CASE WHEN instrument = 'usd_inr' THEN close END) AS usd_inr,
  max(CASE WHEN instrument = 'crude_oil' THEN close END) AS crude_oil,
  max(CASE WHEN instrument = 'sp500' THEN close END) AS sp500
FROM ({VALID_CLOSES_SQL}) v GROUP BY date
"""

MACRO_PANEL_RETURNS_SQL = f"""
WITH p AS ({MACRO_CLOSE_PANEL_SQL}),
l AS (
  SELECT 'nifty50' AS instrument, date, nifty50 AS close FROM p UNION ALL
  SELECT 'usd_inr', date, usd_inr FROM p UNION ALL
  SELECT 'crude_oil', date, crude_oil FROM p UNION ALL
  SELECT 'sp500', date, sp500 FROM p),
f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY instrument ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM l)
SELECT instrument, date, close,
  CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret_plain,
  CASE WHEN lag(filled) OVER w <> 0 THEN filled / lag(filled) OVER w - 1 END AS ret_padded
FROM f WINDOW w AS (PARTITION BY instrument ORDER BY date)
"""

MACRO_FEATURES_SQL = f"""
WITH v AS ({VALID_CLOSES_SQL}),
d AS (
  SELECT instrument, date, close, row_number() OVER w - 1 AS i,
         close - lag(close) OVER w AS d, lag(close) OVER w AS prev
  FROM v WINDOW w AS (PARTITION BY instrument ORDER BY date)),
x AS (
  SELECT instrument, date, close,
    CASE WHEN prev <> 0 THEN close / prev - 1 END AS ret,
    CASE WHEN i >= 14 AND sum(abs(d) * pow(14.0 / 13.0, i)) OVER w > 0 THEN
      100 * sum(CASE WHEN d > 0 THEN d ELSE 0 END * pow(14.0 / 13.0, i)) OVER w
          / sum(abs(d) * pow(14.0 / 13.0, i)) OVER w END AS rsi,
    CASE WHEN count(close) OVER w50 = 50 AND close > avg(close) OVER w50 THEN 1 ELSE 0 END AS trend
  FROM d WINDOW w AS (PARTITION BY instrument ORDER BY date ROWS UNBOUNDED PRECEDING),
               w50 AS (PARTITION BY instrument ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
p AS (
  SELECT date,
    max(CASE WHEN instrument = 'nifty50' THEN ret END) AS nifty_pct,
    max(CASE WHEN instrument = 'usd_inr' THEN ret END) AS usd_change,
    max(CASE WHEN instrument = 'crude_oil' THEN ret END) AS oil_change,
    max(CASE WHEN instrument = 'sp500' THEN ret END) AS sp500_change,
    max(CASE WHEN instrument = 'nifty50' THEN 1 ELSE 0 END) AS has_nifty,
    max(CASE WHEN instrument = 'nifty50' THEN rsi END) AS rsi,
    max(CASE WHEN instrument = 'nifty50' THEN trend END) AS trend
  FROM x GROUP BY date),
g AS (SELECT *, sum(has_nifty) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS grp FROM p),
c AS (
  SELECT *, first_value(rsi) OVER (PARTITION BY grp ORDER BY date) AS c_rsi,
            first_value(trend) OVER (PARTITION BY grp ORDER BY date) AS c_trend
  FROM g)
SELECT date, coalesce(nifty_pct, 0.0) AS nifty_pct, coalesce(CASE WHEN grp > 0 THEN c_rsi END, 0.0) AS nifty_rsi,
  CAST(coalesce(CASE WHEN grp > 0 THEN c_trend END, 0) AS INTEGER) AS nifty_trend,
  coalesce(usd_change, 0.0) AS usd_change, coalesce(oil_change, 0.0) AS oil_change,
  coalesce(sp500_change, 0.0) AS sp500_change
FROM c
"""

MACRO_FEATURES_UNION_SQL = f"""
WITH r AS ({MACRO_PANEL_RETURNS_SQL}),
n AS (
  SELECT date, close, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS d
  FROM r WHERE instrument = 'nifty50' WINDOW w AS (ORDER BY date)),
x AS (
  SELECT date,
    CASE WHEN count(d) OVER w >= 14 AND sum(abs(d) * pow(14.0 / 13.0, i)) OVER w > 0 THEN
      100 * sum(CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0 END * pow(14.0 / 13.0, i)) OVER w
          / sum(abs(d) * pow(14.0 / 13.0, i)) OVER w END AS rsi,
    CASE WHEN close IS NOT NULL AND count(close) OVER w50 = 50 AND close > avg(close) OVER w50
         THEN 1 ELSE 0 END AS trend
  FROM n WINDOW w AS (ORDER BY date ROWS UNBOUNDED PRECEDING),
               w50 AS (ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
p AS (
  SELECT date,
    max(CASE WHEN instrument = 'nifty50' THEN ret_padded END) AS nifty_pct,
    max(CASE WHEN instrument = 'usd_inr' THEN ret_padded END) AS usd_change,
    max(CASE WHEN instrument = 'crude_oil' THEN ret_padded END) AS oil_change,
    max(CASE WHEN instrument = 'sp500' THEN ret_padded END) AS sp500_change
  FROM r GROUP BY date)
SELECT p.date, coalesce(nifty_pct, 0.0) AS nifty_pct, coalesce(x.rsi, 0.0) AS nifty_rsi,
  CAST(coalesce(x.trend, 0) AS INTEGER) AS nifty_trend, coalesce(usd_change, 0.0) AS usd_change,
  coalesce(oil_change, 0.0) AS oil_change, coalesce(sp500_change, 0.0) AS sp500_change
FROM p LEFT JOIN x ON p.date = x.date
"""

MACRO_SNAPSHOT_SQL = f"""
WITH v AS ({VALID_CLOSES_SQL}),
k AS (SELECT * FROM v WHERE date > (SELECT max(date) FROM macro_closes) - INTERVAL 6 MONTH
                        AND date <= (SELECT max(date) FROM macro_closes)),
d AS (
  SELECT instrument, date, close, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS d,
         lag(close) OVER w AS prev
  FROM k WINDOW w AS (PARTITION BY instrument ORDER BY date)),
x AS (
  SELECT instrument, date, i,
    CASE WHEN prev <> 0 THEN close / prev - 1 END AS pct_change,
    CASE WHEN i >= 14 AND sum(abs(d) * pow(14.0 / 13.0, i)) OVER w > 0 THEN
      100 * sum(CASE WHEN d > 0 THEN d ELSE 0 END * pow(14.0 / 13.0, i)) OVER w
          / sum(abs(d) * pow(14.0 / 13.0, i)) OVER w END AS rsi,
    CASE WHEN count(close) OVER w50 = 50 AND close > avg(close) OVER w50 THEN 1 ELSE 0 END AS trend,
    count(*) OVER (PARTITION BY instrument) AS n,
    row_number() OVER (PARTITION BY instrument ORDER BY date DESC) AS rn
  FROM d WINDOW w AS (PARTITION BY instrument ORDER BY date ROWS UNBOUNDED PRECEDING),
               w50 AS (PARTITION BY instrument ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
names AS (SELECT unnest(['nifty50', 'usd_inr', 'crude_oil', 'sp500']) AS instrument)
SELECT names.instrument,
  CASE WHEN n > 14 THEN pct_change ELSE 0.0 END AS pct_change,
  CASE WHEN n > 14 THEN rsi ELSE 50.0 END AS rsi,
  CAST(CASE WHEN n > 14 THEN trend ELSE 0 END AS INTEGER) AS trend
FROM names LEFT JOIN (SELECT * FROM x WHERE rn = 1) x ON names.instrument = x.instrument
"""
