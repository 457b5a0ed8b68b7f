"""Live quote analytics: session candles, the stitched daily series and quotes.

Today's session is built from one-minute bars. When the official daily bar for
that session has not landed yet, the candle is appended to the daily history
("stitched"), and quotes, history exports and the forecaster's input windows
read that stitched series. All per-symbol work shares the ``symbol``
partitioning; per-symbol groups are bounded by sessions (daily) or minutes in a
session (intraday), so no group grows with the size of the universe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_missing, missing_to_null, safe_return
from ..functions.signals import day_change
from ..functions.time import in_session, local_date
from ..operators import indicators as ind
from ..session import work_dir
from ..sources.landed import read_landed
from .ingest import INTRADAY_SQL, STORED_BARS_SQL, intraday_bars, newest_good_date, stored_bars

CANDLE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def session_minutes(intraday: DataFrame) -> DataFrame:
    """Flag each minute bar as inside the exchange's trading hours."""
    return intraday.select("symbol", "ts", in_session("ts").alias("in_session"))


def session_candles(intraday: DataFrame) -> DataFrame:
    """One candle per (symbol, local session date) from in-session minutes."""
    m = intraday.filter(in_session("ts")).withColumn("date", local_date("ts"))
    vol = F.when(~is_missing("volume"), F.col("volume"))
    return m.groupBy("symbol", "date").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.coalesce(F.sum(vol), F.lit(0.0)).cast("long").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("minutes"))


def _latest_candle(candles: DataFrame) -> DataFrame:
    return candles.groupBy("symbol").agg(
        F.max_by(F.struct(*[c for c in CANDLE_COLUMNS if c != "symbol"]), "date").alias("c"))


def stitched_series(bars: DataFrame, candles: DataFrame, months: int | None = 12,
                    newest: DataFrame | None = None) -> DataFrame:
    """Daily history plus the latest candle when it is newer than the last official bar.

    Only the trailing ``months`` before the newest date over bars and candles
    are kept (or before ``newest``, a one-row frame with column ``__t``, when a
    caller recomputes a subset of symbols); all with ``months=None``. Symbols with
    candles but no bars give nothing.
    """
    last_bar = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    live = (last_bar.join(_latest_candle(candles), "symbol")
            .filter(F.col("c.date") > F.col("last_date"))
            .select("symbol", *[F.col(f"c.{c}").alias(c) for c in CANDLE_COLUMNS if c != "symbol"])
            .withColumn("live", F.lit(True)))
    series = bars.select(*CANDLE_COLUMNS).withColumn("live", F.lit(False)).unionByName(live)
    if months is None:
        return series
    if newest is None:
        newest = (bars.select("date").unionByName(candles.select("date"))
                  .agg(F.max("date").alias("__t")))
    return (series.crossJoin(F.broadcast(newest))
            .filter(F.col("date") > F.add_months("__t", -months)).drop("__t"))


def current_prices(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Official close, unless a newer intraday session exists; then its last close."""
    last_bar = bars.groupBy("symbol").agg(F.max_by(F.struct("date", "close"), "date").alias("b"))
    cand = _latest_candle(candles)
    j = last_bar.join(cand, "symbol", "left")
    use_live = F.col("c.date").isNotNull() & (F.col("c.date") > F.col("b.date"))
    return j.select(
        "symbol",
        F.when(use_live, F.col("c.date")).otherwise(F.col("b.date")).alias("price_date"),
        F.when(use_live, F.col("c.close")).otherwise(F.col("b.close")).alias("current_price"),
        F.when(use_live, F.lit("intraday")).otherwise(F.lit("daily")).alias("source"))


def quote_snapshot(stitched: DataFrame) -> DataFrame:
    """Last row's price, open, high and low; previous close from the row before (or the price)."""
    w = ind.series_window()
    s = stitched.withColumn("prev", F.lag("close").over(w))
    return s.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "open", "high", "low", "prev"), "date").alias("q")
    ).select("symbol", F.col("q.date").alias("date"), F.col("q.close").alias("price"),
             F.col("q.open").alias("open"), F.col("q.high").alias("high"), F.col("q.low").alias("low"),
             F.coalesce(F.col("q.prev"), F.col("q.close")).alias("prev_close"))


def history_sufficiency(watchlist: DataFrame, stitched: DataFrame, min_rows: int = 50) -> DataFrame:
    """Per watchlist symbol: bars available and whether that is enough for a signal."""
    n = stitched.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    j = watchlist.select("symbol").join(n, "symbol", "left").withColumn(
        "n_bars", F.coalesce("n_bars", F.lit(0)).cast("long"))
    status = (F.when(F.col("n_bars") >= min_rows, "ok")
              .when(F.col("n_bars") > 0, "insufficient").otherwise("unavailable"))
    return j.select("symbol", "n_bars", status.alias("status"))


def quote_analytics(stitched: DataFrame, ma_rows: int = 50) -> DataFrame:
    """Day change, 50-session average and return volatility per symbol."""
    w = ind.series_window()
    wd = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    s = (stitched.withColumn("ret", safe_return("close", F.lag("close").over(w)))
         .withColumn("prev", F.lag("close").over(w))
         .withColumn("__rn", F.row_number().over(wd)))
    agg = s.groupBy("symbol").agg(
        F.max_by(F.struct("close", "prev"), "date").alias("q"),
        F.when(F.count(F.when(F.col("__rn") <= ma_rows, F.col("close"))) == ma_rows,
               F.avg(F.when(F.col("__rn") <= ma_rows, F.col("close")))).alias("ma50"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"))
    price = F.bround(F.col("q.close"), 2)
    prev = F.bround(F.coalesce(F.col("q.prev"), F.col("q.close")), 2)
    out = agg.select("symbol", price.alias("current_price"), prev.alias("prev_close"), "ma50", "volatility")
    ch = day_change("current_price", "prev_close")
    return out.select("symbol", "current_price", "prev_close", ch.change.alias("change"),
                      ch.change_pct.alias("change_pct"), ch.direction.alias("direction"), "ma50", "volatility")


def latest_close_windows(stitched: DataFrame, n: int = 60) -> DataFrame:
    """The last ``n`` closes per symbol, oldest first; symbols with fewer rows give none."""
    wd = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    last = stitched.withColumn("__rn", F.row_number().over(wd)).filter(F.col("__rn") <= n)
    g = last.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("__n"),
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("__w"))
    return (g.filter(F.col("__n") == n)
            .select("symbol", "last_date", F.transform("__w", lambda x: x["close"]).alias("closes")))


def price_history_records(stitched: DataFrame) -> DataFrame:
    """Each row of the stitched history as a JSON record without volume; NaN becomes null."""
    rec = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[missing_to_null(c).alias(c) for c in ["open", "high", "low", "close"]])
    return stitched.select("symbol", "date", F.to_json(rec, {"ignoreNullFields": "false"}).alias("record"))


def minmax_scaled(bars: DataFrame, col: str = "close") -> DataFrame:
    """Per-symbol scaling of closes to [0, 1] with the bounds needed to map back (0 when flat)."""
    w = Window.partitionBy("symbol")
    s = bars.withColumn("close_min", F.min(col).over(w)).withColumn("close_max", F.max(col).over(w))
    rng = F.col("close_max") - F.col("close_min")
    scaled = F.when(rng == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(col) - F.col("close_min"), rng))
    return s.select("symbol", "date", F.col(col).alias("close"), scaled.alias("scaled"), "close_min", "close_max")


# ---------------------------------------------------------------------------
# Jobs over landed tables.


def _bars(spark, root):
    return stored_bars(read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist"))


def _candles(spark, root):
    return session_candles(intraday_bars(read_landed(spark, root, "minute_bars")))


def newest_session(spark: SparkSession, root: str) -> DataFrame:
    """One row: the newest date over storable daily rows and in-session minutes.

    Partial aggregates over the landed rows give the same bound as the stored
    bars and candles without recomputing (and reshuffling) either.
    """
    landed, wl = read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist")
    minutes = read_landed(spark, root, "minute_bars")
    m = minutes.filter(in_session("ts")).agg(F.max(local_date("ts")).alias("d"))
    return newest_good_date(landed, wl).crossJoin(m).select(
        F.greatest(F.col("newest"), F.col("d")).alias("__t"))


def stitched_job(spark: SparkSession, root: str) -> DataFrame:
    return stitched_series(_bars(spark, root), _candles(spark, root), newest=newest_session(spark, root))


def session_candles_job(spark: SparkSession, root: str) -> DataFrame:
    return _candles(spark, root)


def in_session_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    return session_minutes(intraday_bars(read_landed(spark, root, "minute_bars")))


def current_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return current_prices(_bars(spark, root), _candles(spark, root))


def quote_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return quote_snapshot(stitched_job(spark, root))


def history_sufficiency_job(spark: SparkSession, root: str) -> DataFrame:
    return history_sufficiency(read_landed(spark, root, "watchlist"), stitched_job(spark, root))


def quote_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    return quote_analytics(stitched_job(spark, root))


def latest_close_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_close_windows(stitched_job(spark, root))


def price_history_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Records of the stitched history; they are also written as JSON lines to the shared folder."""
    recs = price_history_records(stitched_job(spark, root)).checkpoint(eager=True)
    recs.select("record").write.mode("overwrite").text(work_dir(spark, "price-history"))
    return recs


def write_price_history(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the stitched history as JSON lines, one record per symbol and session."""
    recs = price_history_records(stitched_job(spark, root))
    (recs.select("symbol", "date", F.from_json("record", "date string, open double, high double, "
                                                          "low double, close double").alias("r"))
     .select("symbol", "r.*").write.mode("overwrite").option("ignoreNullFields", "false").json(out_path))


def minmax_scaled_closes_job(spark: SparkSession, root: str) -> DataFrame:
    return minmax_scaled(_bars(spark, root))


def direction_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return ind.direction_label(_bars(spark, root).select("symbol", "date", "close")).select(
        "symbol", "date", "label")


# ---------------------------------------------------------------------------
# Results stated in SQL (DuckDB dialect), used to check the jobs.

IN_SESSION_SQL = f"""
SELECT symbol, ts,
  ((epoch_us(ts) + 19800000000) % 86400000000) BETWEEN 33300000000 AND 55800000000 AS in_session
FROM ({INTRADAY_SQL}) i
"""

SESSION_CANDLES_SQL = f"""
SELECT symbol, date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, ts) AS close,
  CAST(coalesce(sum(CASE WHEN volume IS NULL OR CAST(volume AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL
                         ELSE volume END), 0) AS BIGINT) AS volume,
  CAST(count(*) AS INTEGER) AS minutes
FROM (SELECT *, CAST(DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 19800000000) / 86400000000) AS INTEGER) AS DATE) AS date
      FROM ({INTRADAY_SQL}) i
      WHERE ((epoch_us(ts) + 19800000000) % 86400000000) BETWEEN 33300000000 AND 55800000000) m
GROUP BY symbol, date
"""

STITCHED_SQL = f"""
WITH b AS ({STORED_BARS_SQL}),
c AS ({SESSION_CANDLES_SQL}),
lb AS (SELECT symbol, max(date) AS last_date FROM b GROUP BY symbol),
lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM c) x WHERE rn = 1),
s AS (
  SELECT symbol, date, open, high, low, close, volume, false AS live FROM b
  UNION ALL
  SELECT lc.symbol, lc.date, lc.open, lc.high, lc.low, lc.close, lc.volume, true
  FROM lc JOIN lb ON lc.symbol = lb.symbol WHERE lc.date > lb.last_date)
SELECT * FROM s
WHERE date > (SELECT max(d) FROM (SELECT date AS d FROM b UNION ALL SELECT date FROM c) u) - INTERVAL 12 MONTH
"""

CURRENT_PRICES_SQL = f"""
WITH b AS ({STORED_BARS_SQL}),
c AS ({SESSION_CANDLES_SQL}),
lb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM b) x WHERE rn = 1),
lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM c) x WHERE rn = 1)
SELECT lb.symbol,
  CASE WHEN lc.date > lb.date THEN lc.date ELSE lb.date END AS price_date,
  CASE WHEN lc.date > lb.date THEN lc.close ELSE lb.close END AS current_price,
  CASE WHEN lc.date > lb.date THEN 'intraday' ELSE 'daily' END AS source
FROM lb LEFT JOIN lc ON lb.symbol = lc.symbol
"""

QUOTE_SNAPSHOT_SQL = f"""
SELECT symbol, date, close AS price, open, high, low, coalesce(prev, close) AS prev_close FROM (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM ({STITCHED_SQL}) s) x
WHERE rn = 1
"""

HISTORY_SUFFICIENCY_SQL = f"""
SELECT w.symbol, coalesce(n, 0) AS n_bars,
  CASE WHEN coalesce(n, 0) >= 50 THEN 'ok' WHEN coalesce(n, 0) > 0 THEN 'insufficient' ELSE 'unavailable' END AS status
FROM watchlist w LEFT JOIN (SELECT symbol, count(*) AS n FROM ({STITCHED_SQL}) s GROUP BY symbol) c
  ON w.symbol = c.symbol
"""

QUOTE_ANALYTICS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret,
         lag(close) OVER w AS prev, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM ({STITCHED_SQL}) x WINDOW w AS (PARTITION BY symbol ORDER BY date)),
a AS (
  SELECT symbol,
    round_even(max(CASE WHEN rn = 1 THEN close END), 2) AS current_price,
    round_even(max(CASE WHEN rn = 1 THEN coalesce(prev, close) END), 2) AS prev_close,
    CASE WHEN count(CASE WHEN rn <= 50 THEN close END) = 50 THEN avg(CASE WHEN rn <= 50 THEN close END) END AS ma50,
    CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
  FROM s GROUP BY symbol)
SELECT symbol, current_price, prev_close, current_price - prev_close AS change,
  CASE WHEN prev_close <> 0 THEN 100 * (current_price - prev_close) / prev_close END AS change_pct,
  CASE WHEN current_price - prev_close >= 0 THEN 'up' ELSE 'down' END AS direction, ma50, volatility
FROM a
"""

LATEST_CLOSE_WINDOWS_SQL = f"""
SELECT symbol, max(date) AS last_date, list(close ORDER BY date) AS closes
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ({STITCHED_SQL}) s) x
WHERE rn <= 60 GROUP BY symbol HAVING count(*) = 60
"""

MINMAX_SCALED_CLOSES_SQL = f"""
SELECT symbol, date, close,
  CASE WHEN max(close) OVER p = min(close) OVER p THEN 0.0
       ELSE (close - min(close) OVER p) / (max(close) OVER p - min(close) OVER p) END AS scaled,
  min(close) OVER p AS close_min, max(close) OVER p AS close_max
FROM ({STORED_BARS_SQL}) b WINDOW p AS (PARTITION BY symbol)
"""

DIRECTION_LABELS_SQL = f"""
SELECT symbol, date,
  CASE WHEN lead(close) OVER w IS NULL THEN NULL WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS label
FROM ({STORED_BARS_SQL}) b WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""
