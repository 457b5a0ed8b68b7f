"""Indicator reports over the stored bars: technicals, RSI variants, trend, screens."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_return
from ..operators import indicators as ind
from ..session import ship_package
from ..sources.landed import read_landed
from .ingest import STORED_BARS_SQL, newest_good_date, stored_bars, stored_bars_job


def technicals_table(bars: DataFrame) -> DataFrame:
    """Rows where RSI, 50-session average, return and RSI slope all exist."""
    t = ind.technicals(bars.select("symbol", "date", "close"))
    return (t.select("symbol", "date", "close", "RSI", "SMA_50", "pct_change", "rsi_slope")
            .dropna(subset=["RSI", "SMA_50", "pct_change", "rsi_slope"]))


def rsi_table(bars: DataFrame, smoothing: str = "adjusted", n: int = 14) -> DataFrame:
    return ind.rsi(bars.select("symbol", "date", "close"), "close", n, smoothing, "rsi").select(
        "symbol", "date", "rsi")


def sma_trend_table(bars: DataFrame, n: int = 50) -> DataFrame:
    t = ind.sma(bars.select("symbol", "date", "close"), "close", n, "sma_50")
    return ind.trend_flag(t, "close", "sma_50", "trend")


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Each symbol's most recent session with its indicators (a universe screen)."""
    t = ind.technicals(bars.select("symbol", "date", "close"))
    t = ind.trend_flag(t, "close", "SMA_50", "trend")
    last = F.max_by(F.struct("date", "close", "RSI", "SMA_50", "pct_change", "rsi_slope", "trend"),
                    F.col("date")).alias("r")
    return t.groupBy("symbol").agg(last).select(
        "symbol", "r.date", "r.close", F.col("r.RSI").alias("rsi"), F.col("r.SMA_50").alias("sma_50"),
        "r.pct_change", "r.rsi_slope", "r.trend")


def return_volatility(bars: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Sample standard deviation of daily returns over the trailing window, per symbol.

    ``as_of`` defaults to the newest date in the bars (or is a one-row frame
    holding it); it is applied as a broadcast one-row value, so the date
    filter stays a plain predicate.
    """
    kept = ind.trailing_period(bars.select("symbol", "date", "close"), months=months, as_of=as_of)
    r = ind.pct_change(kept, "close", "ret")
    return r.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"))


def seeded_average(values: pd.Series, n: int) -> pd.Series:
    """Exponential average that starts at the ``n``-th value with the mean of the first ``n``."""
    seeded = values.astype("float64").copy()
    seeded.iloc[:n - 1] = float("nan")
    if len(seeded) >= n:
        seeded.iloc[n - 1] = values.iloc[:n].mean()
    return seeded.ewm(span=n, adjust=False).mean()


def macd_table(bars: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9) -> DataFrame:
    """The ``fast`` less the ``slow`` average of the close, its own average as signal, and their gap.

    Each value depends on the one before, so a symbol's sessions are followed in
    one task; their number is bounded by the calendar. Values are NULL until
    their averages have started.
    """
    ship_package(bars.sparkSession)

    def follow(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date", ignore_index=True)
        macd = seeded_average(series["close"], fast) - seeded_average(series["close"], slow)
        signal = seeded_average(macd.iloc[slow - 1:], smooth).reindex(series.index)
        return series[["symbol", "date"]].assign(macd=macd, signal=signal, histogram=macd - signal)

    return bars.select("symbol", "date", "close").groupBy("symbol").applyInPandas(
        follow, "symbol string, date date, macd double, signal double, histogram double")


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    return macd_table(stored_bars_job(spark, root))


def technicals_job(spark: SparkSession, root: str) -> DataFrame:
    return technicals_table(stored_bars_job(spark, root))


def rsi_adjusted_job(spark: SparkSession, root: str) -> DataFrame:
    return rsi_table(stored_bars_job(spark, root), "adjusted")


def rsi_recursive_job(spark: SparkSession, root: str) -> DataFrame:
    return rsi_table(stored_bars_job(spark, root), "recursive")


def rsi_wilder_job(spark: SparkSession, root: str) -> DataFrame:
    return rsi_table(stored_bars_job(spark, root), "wilder")


def sma_50_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return sma_trend_table(stored_bars_job(spark, root))


def latest_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_indicators(stored_bars_job(spark, root))


def return_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    landed, wl = read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist")
    return return_volatility(stored_bars(landed, wl), as_of=newest_good_date(landed, wl))


# Adjusted RSI in SQL for series shorter than a few thousand rows (the weights
# are used directly), with SMA, return and slope, as a check of the windows.
INDICATORS_SQL = f"""
WITH b AS ({STORED_BARS_SQL}),
d AS (
  SELECT symbol, date, close, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS d,
         lag(close) OVER w AS prev_close
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
r AS (
  SELECT symbol, date, close, i, prev_close,
    CASE WHEN i >= 14 AND sum(abs(d) * pow(14.0 / 13.0, i)) OVER w > 0 THEN
      100 * sum(CASE WHEN d > 0 THEN d ELSE 0 END * pow(14.0 / 13.0, i)) OVER w
          / sum(abs(d) * pow(14.0 / 13.0, i)) OVER w END AS rsi,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING),
               w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, date, close, rsi, sma_50,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS pct_change,
       rsi - lag(rsi) OVER (PARTITION BY symbol ORDER BY date) AS rsi_slope
FROM r
"""

TECHNICALS_SQL = f"""
SELECT symbol, date, close, rsi AS "RSI", sma_50 AS "SMA_50", pct_change, rsi_slope
FROM ({INDICATORS_SQL}) x
WHERE rsi IS NOT NULL AND sma_50 IS NOT NULL AND pct_change IS NOT NULL AND rsi_slope IS NOT NULL
"""

RSI_ADJUSTED_SQL = f"SELECT symbol, date, rsi FROM ({INDICATORS_SQL}) x"

# Recursive and Wilder RSI through their closed forms (weights r^-j, with the
# first change weighted n times, or r^-max(j, n)).
_RSI_WEIGHTED_SQL = """
WITH b AS ({bars}),
d AS (
  SELECT symbol, date, row_number() OVER w - 1 AS i, close - lag(close) OVER w AS d
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
x AS (SELECT symbol, date, i, d, {weight} AS wt FROM d)
SELECT symbol, date,
  CASE WHEN i >= {first} AND sum(abs(d) * wt) OVER w > 0 THEN
    100 * sum(CASE WHEN d > 0 THEN d ELSE 0 END * wt) OVER w / sum(abs(d) * wt) OVER w END AS rsi
FROM x WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

RSI_RECURSIVE_SQL = _RSI_WEIGHTED_SQL.format(
    bars=STORED_BARS_SQL, first=1,
    weight="pow(14.0 / 13.0, i) * CASE WHEN i = 1 THEN 14 ELSE 1 END")

RSI_WILDER_SQL = _RSI_WEIGHTED_SQL.format(
    bars=STORED_BARS_SQL, first=14, weight="pow(14.0 / 13.0, greatest(i, 14))")

SMA_50_TREND_SQL = f"""
SELECT symbol, date, close, sma_50, CASE WHEN close > sma_50 THEN 1 ELSE 0 END AS trend
FROM ({INDICATORS_SQL}) x
"""

LATEST_INDICATORS_SQL = f"""
SELECT symbol, date, close, rsi, sma_50, pct_change, rsi_slope,
       CASE WHEN close > sma_50 THEN 1 ELSE 0 END AS trend
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM ({INDICATORS_SQL}) x) y
WHERE rn = 1
"""

RETURN_VOLATILITY_SQL = f"""
WITH b AS ({STORED_BARS_SQL}),
k AS (SELECT * FROM b WHERE date > (SELECT max(date) FROM b) - INTERVAL 12 MONTH
                        AND date <= (SELECT max(date) FROM b)),
r AS (SELECT symbol, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, count(ret) AS n_returns,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM r GROUP BY symbol
"""
