"""Training tables for the direction model and the price forecaster.

``training_table`` assembles the 18-column feature table in one lazy plan:
the bars are exchanged once on ``symbol`` and every per-symbol step (indicators,
the carry-forward of market context, the sentiment attachment) runs on that
partitioning. The market-context table has one row per calendar date, a size
bound that does not grow with symbols, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import indicators as ind
from ..operators.sentiment import daily_sentiment
from ..sources import tables
from ..session import work_dir
from ..sources.landed import read_landed
from .ingest import STORED_BARS_SQL, stored_bars
from .macro import MACRO_FEATURES_SQL, MACRO_FEATURES_UNION_SQL, macro_features, macro_features_union

MACRO_COLS = schemas.MACRO_FEATURE_COLUMNS
TRAINING_COLUMNS = schemas.TRAINING_TABLE.fieldNames()


def attach_daily(bars: DataFrame, daily: DataFrame, cols: list[str], key: str = "symbol",
                 order: str = "date") -> DataFrame:
    """Left-attach per-(key, order) values to the bars, co-partitioned on ``key``.

    Only the daily side is exchanged on ``key``; when the bars are already
    hash-partitioned on ``key`` (as the stored bars are), the union keeps that
    partitioning, a window over ``(key, order)`` copies the daily values onto
    the bar of the same day, and later windows over ``key`` reuse it too, so
    attaching a table that grows with the data costs no shuffle of the bars.
    """
    side = daily.select(key, order, *cols).withColumn("__side", F.lit(1)).repartition(key)
    base = bars.withColumn("__side", F.lit(0))
    u = base.unionByName(side, allowMissingColumns=True)
    w = Window.partitionBy(key, order)
    for c in cols:
        u = u.withColumn(c, F.max(F.when(F.col("__side") == 1, F.col(c))).over(w))
    return u.filter(F.col("__side") == 0).drop("__side")


def training_table(bars: DataFrame, macro: DataFrame, news: DataFrame, calendar: str = "own") -> DataFrame:
    """Bars, technicals, market context and daily news sentiment; complete rows only.

    ``calendar="own"`` computes market context on each instrument's own dates;
    ``"union"`` on the union calendar, where other markets' days leave holes.
    Market context joins on the exact date; a bar date without it carries the
    symbol's latest earlier joined values. Sentiment joins on (symbol, date) and
    defaults to 0.0, so weekend news never joins.
    """
    mf = macro_features(macro) if calendar == "own" else macro_features_union(macro)
    b = bars.select("symbol", "date", "open", "high", "low", "close", "volume")
    b = attach_daily(b, daily_sentiment(news), ["daily_sentiment"])
    t = ind.technicals(b)
    t = t.join(F.broadcast(mf), "date", "left")
    t = ind.forward_fill(t, MACRO_COLS)
    t = t.withColumn("daily_sentiment", F.coalesce("daily_sentiment", F.lit(0.0)))
    return t.select(*TRAINING_COLUMNS).dropna()


def labelled(table: DataFrame) -> DataFrame:
    """Training rows with the next-session direction label; the last row of a symbol is dropped."""
    return ind.direction_label(table).filter(F.col("label").isNotNull())


def split_cutoff(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """One-row frame with the first test date: the date of row ``floor(fraction * n)`` by date.

    Computed from per-date counts (one row per date, bounded by the calendar),
    so no global sort of the rows is needed.
    """
    per_date = rows.groupBy("date").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (per_date.withColumn("__cum", F.sum("__c").over(w))
           .withColumn("__n", F.sum("__c").over(Window.partitionBy())))
    pos = F.floor(F.col("__n") * F.lit(fraction))
    return cum.filter(F.col("__cum") > pos).agg(F.min("date").alias("cutoff"))


def ordered_split(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Tag rows 'train' before the cut-off date and 'test' from it on; no date is on both sides."""
    cut = split_cutoff(rows, fraction)
    return (rows.crossJoin(F.broadcast(cut))
            .withColumn("split", F.when(F.col("cutoff").isNull() | (F.col("date") < F.col("cutoff")),
                                        F.lit("train")).otherwise(F.lit("test")))
            .drop("cutoff"))


def scaler_stats(train: DataFrame, cols=schemas.FEATURE_COLUMNS) -> DataFrame:
    """One row: mean and population standard deviation of each feature over training rows."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd")]
    return train.agg(*aggs)


def standardise(rows: DataFrame, stats: DataFrame, cols=schemas.FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """``features`` array of ``(x - mean) / sd`` in column order; a constant feature gives 0."""
    j = rows.crossJoin(F.broadcast(stats))
    vals = []
    for c in cols:
        x, m, s = F.col(c).cast("double"), F.col(f"{c}__mean"), F.col(f"{c}__sd")
        vals.append(F.when(s > 0, (x - m) / s).otherwise(F.lit(0.0)))
    return j.withColumn(out, F.array(*vals)).drop(*[f"{c}__mean" for c in cols], *[f"{c}__sd" for c in cols])


def direction_training_set(table: DataFrame, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Labelled, split and standardised rows, plus the scaler statistics fitted on train rows.

    The labelled rows feed the cut-off, the scaler and the output, so they are
    checkpointed once to the shared checkpoint folder instead of being
    recomputed from the bars three times.
    """
    rows = ordered_split(labelled(table).checkpoint(eager=True), fraction)
    stats = scaler_stats(rows.filter(F.col("split") == "train"))
    out = standardise(rows, stats).select("symbol", "date", "split", "label", "features")
    return out, stats


def closes_minmax(table: DataFrame, col: str = "close") -> DataFrame:
    """Per-symbol close bounds for scaling to [0, 1] and back."""
    return table.groupBy("symbol").agg(F.min(col).alias("close_min"), F.max(col).alias("close_max"))


def sequence_windows(table: DataFrame, n: int = 60) -> DataFrame:
    """Sixty preceding scaled closes of the same symbol, oldest first, and this row's scaled close.

    Rows with fewer than ``n`` earlier rows give none. The output is ``n`` times
    the input, so it is meant to be consumed, not stored.
    """
    w = Window.partitionBy("symbol")
    s = (table.select("symbol", "date", "close")
         .withColumn("__lo", F.min("close").over(w)).withColumn("__hi", F.max("close").over(w)))
    rng = F.col("__hi") - F.col("__lo")
    s = s.withColumn("scaled", F.when(rng == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("close") - F.col("__lo"), rng)))
    hist = F.collect_list("scaled").over(ind.series_window().rowsBetween(-n, -1))
    return (s.withColumn("history", hist).filter(F.size("history") == n)
            .select("symbol", "date", "history", F.col("scaled").alias("target")))


# ---------------------------------------------------------------------------
# Jobs over landed tables.


def _inputs(spark, root):
    bars = stored_bars(read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist"))
    return bars, read_landed(spark, root, "macro_closes"), read_landed(spark, root, "news_articles")


def training_table_handoff(spark: SparkSession, root: str, calendar: str = "own") -> DataFrame:
    """Build the training table, hand it over as CSV in the shared folder and read it back typed."""
    path = work_dir(spark, f"training-csv-{calendar}")
    write_training_csv(training_table(*_inputs(spark, root), calendar=calendar), path)
    return read_training_csv(spark, path)


def build_training_table_job(spark: SparkSession, root: str) -> DataFrame:
    return training_table_handoff(spark, root, "own")


def build_training_table_union_job(spark: SparkSession, root: str) -> DataFrame:
    return training_table_handoff(spark, root, "union")


def ordered_split_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_split(labelled(training_table(*_inputs(spark, root)))).select("symbol", "date", "split")


def direction_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Standardised training rows; the scaler statistics are saved beside the direction model."""
    from .direction import model_dir
    rows, stats = direction_training_set(training_table(*_inputs(spark, root)))
    stats.write.mode("overwrite").parquet(model_dir(spark, root) + "/direction_training_scaler")
    return rows


def sequence_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecaster windows; the per-symbol close bounds are saved for unscaling."""
    from .direction import model_dir
    table = training_table(*_inputs(spark, root)).select("symbol", "date", "close").checkpoint(eager=True)
    closes_minmax(table).write.mode("overwrite").parquet(model_dir(spark, root) + "/sequence_scaler")
    return sequence_windows(table)


def write_training_csv(df: DataFrame, path: str) -> None:
    """Hand the training table to model fitting as CSV with a header."""
    df.select(*TRAINING_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV hand-off back with the explicit training-table schema."""
    return spark.read.schema(schemas.TRAINING_TABLE).option("header", True).csv(path)


def run_training_table(spark: SparkSession, root: str, warehouse: str, calendar: str = "own") -> dict:
    """Write the training table as CSV under ``warehouse`` and return its location."""
    path = f"{tables.table_dir(warehouse, 'training_csv')}_{calendar}"
    write_training_csv(training_table(*_inputs(spark, root), calendar=calendar), path)
    return {"training_csv": path}


# ---------------------------------------------------------------------------
# Results stated in SQL (DuckDB dialect), used to check the jobs.

_TRAINING_SQL = """
WITH b AS ({bars}),
d AS (
  SELECT symbol, date, open, high, low, close, volume, row_number() OVER w - 1 AS i,
         close - lag(close) OVER w AS d, lag(close) OVER w AS prev
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
r AS (
  SELECT *,
    CASE WHEN i >= 14 AND sum(abs(d) * pow(14.0 / 13.0, i)) OVER w > 0 THEN
      100 * sum(CASE WHEN d > 0 THEN d ELSE 0 END * pow(14.0 / 13.0, i)) OVER w
          / sum(abs(d) * pow(14.0 / 13.0, i)) OVER w END AS rsi,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN prev <> 0 THEN close / prev - 1 END AS pct_change
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING),
               w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
m AS ({macro}),
s AS (SELECT symbol, CAST(published_date AS DATE) AS date, avg(sentiment_score) AS daily_sentiment
      FROM news_articles WHERE published_date IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT r.*, rsi - lag(rsi) OVER (PARTITION BY r.symbol ORDER BY r.date) AS rsi_slope,
    m.date IS NOT NULL AS has_m, m.nifty_pct, m.nifty_rsi, m.nifty_trend, m.usd_change, m.oil_change, m.sp500_change,
    coalesce(s.daily_sentiment, 0.0) AS daily_sentiment
  FROM r LEFT JOIN m ON r.date = m.date LEFT JOIN s ON r.symbol = s.symbol AND r.date = s.date),
f AS (
  SELECT *, last_value(nifty_pct IGNORE NULLS) OVER w AS f_nifty_pct,
    last_value(nifty_rsi IGNORE NULLS) OVER w AS f_nifty_rsi,
    last_value(nifty_trend IGNORE NULLS) OVER w AS f_nifty_trend,
    last_value(usd_change IGNORE NULLS) OVER w AS f_usd_change,
    last_value(oil_change IGNORE NULLS) OVER w AS f_oil_change,
    last_value(sp500_change IGNORE NULLS) OVER w AS f_sp500_change
  FROM j WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT date, symbol, open, high, low, close, volume, rsi AS "RSI", sma_50 AS "SMA_50", pct_change, rsi_slope,
  f_nifty_pct AS nifty_pct, f_nifty_rsi AS nifty_rsi, f_nifty_trend AS nifty_trend, f_usd_change AS usd_change,
  f_oil_change AS oil_change, f_sp500_change AS sp500_change, daily_sentiment
FROM f
WHERE rsi IS NOT NULL AND sma_50 IS NOT NULL AND pct_change IS NOT NULL AND rsi_slope IS NOT NULL
  AND f_nifty_pct IS NOT NULL AND f_nifty_rsi IS NOT NULL AND f_nifty_trend IS NOT NULL
  AND f_usd_change IS NOT NULL AND f_oil_change IS NOT NULL AND f_sp500_change IS NOT NULL
"""

BUILD_TRAINING_TABLE_SQL = _TRAINING_SQL.format(bars=STORED_BARS_SQL, macro=MACRO_FEATURES_SQL)
BUILD_TRAINING_TABLE_UNION_SQL = _TRAINING_SQL.format(bars=STORED_BARS_SQL, macro=MACRO_FEATURES_UNION_SQL)

ORDERED_SPLIT_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
l AS (SELECT symbol, date FROM (
  SELECT symbol, date, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS nxt FROM t) x WHERE nxt IS NOT NULL),
c AS (SELECT date FROM l ORDER BY date LIMIT 1 OFFSET (SELECT CAST(floor(0.8 * count(*)) AS BIGINT) FROM l))
SELECT symbol, date, CASE WHEN date < (SELECT date FROM c) THEN 'train' ELSE 'test' END AS split FROM l
"""

SEQUENCE_WINDOWS_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
s AS (SELECT symbol, date,
  CASE WHEN max(close) OVER p = min(close) OVER p THEN 0.0
       ELSE (close - min(close) OVER p) / (max(close) OVER p - min(close) OVER p) END AS scaled
  FROM t WINDOW p AS (PARTITION BY symbol))
SELECT symbol, date, history, scaled AS target FROM (
  SELECT symbol, date, scaled,
    list(scaled) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS history
  FROM s) x WHERE len(history) = 60
"""

_FEATURE_SQL_COLS = ['"RSI"', "rsi_slope", "pct_change", "daily_sentiment", "nifty_pct", "nifty_rsi",
                     "nifty_trend", "usd_change", "oil_change", "sp500_change"]

DIRECTION_TRAINING_SET_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
l AS (SELECT * FROM (
  SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS nxt FROM t) x WHERE nxt IS NOT NULL),
c AS (SELECT date FROM l ORDER BY date LIMIT 1 OFFSET (SELECT CAST(floor(0.8 * count(*)) AS BIGINT) FROM l)),
x AS (SELECT *, CASE WHEN date < (SELECT date FROM c) THEN 'train' ELSE 'test' END AS split,
             CASE WHEN nxt > close THEN 1 ELSE 0 END AS label FROM l),
st AS (SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m{i}, stddev_pop(CAST({c} AS DOUBLE)) AS s{i}"
                         for i, c in enumerate(_FEATURE_SQL_COLS))} FROM x WHERE split = 'train')
SELECT symbol, date, split, label,
  [{", ".join(f"CASE WHEN s{i} > 0 THEN (CAST({c} AS DOUBLE) - m{i}) / s{i} ELSE 0.0 END"
              for i, c in enumerate(_FEATURE_SQL_COLS))}] AS features
FROM x, st
"""
