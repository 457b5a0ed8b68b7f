"""Daily and intraday bar ingestion: normalise, quarantine, deduplicate, upsert.

Landed vendor files are dirty: tickers vary in case and suffix, prices or volume
can be NaN, a stretch of history is fetched twice (the later fetch being the
correct one) and some rows are sent twice. These jobs turn them into the
stored ``bars`` table keyed by ``(symbol, date)`` and the ``intraday`` table
keyed by ``(symbol, ts)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import is_missing
from ..functions.symbols import column_to_symbol, to_symbol
from ..sources import tables
from ..session import work_dir
from ..sources.landed import read_landed

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def with_symbol(landed: DataFrame, ticker: str = "ticker") -> DataFrame:
    """Add the normalised ``symbol`` of the vendor ticker."""
    return landed.withColumn("symbol", to_symbol(ticker))


def watchlist_rows(landed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep landed rows whose symbol is on the watchlist (a semi join, no row duplication)."""
    return landed.join(watchlist.select("symbol"), "symbol", "left_semi")


def bad_row(fields=PRICE_FIELDS):
    return reduce(lambda a, b: a | b, [is_missing(f) for f in fields])


def bad_fields(fields=PRICE_FIELDS):
    """Comma-separated names of the missing fields, in field order."""
    return F.concat_ws(",", *[F.when(is_missing(f), F.lit(f)) for f in fields])


def latest_fetch(good: DataFrame, keys=("symbol", "date")) -> DataFrame:
    """One row per key: the greatest ``fetched_at``, then the largest close, then volume.

    A single aggregate with map-side partial aggregation: each task keeps only
    the best row per key before the shuffle, so repeated fetches and copies never
    cross the network more than once per task.
    """
    best = F.max(F.struct("fetched_at", "close", "volume", "open", "high", "low")).alias("b")
    return (good.groupBy(*keys).agg(best)
            .select(*keys, "b.open", "b.high", "b.low", "b.close",
                    F.col("b.volume").cast("long").alias("volume")))


def upsert(existing: DataFrame, incoming: DataFrame, keys=("symbol", "date")) -> DataFrame:
    """Insert or replace on ``keys``; incoming rows win. Idempotent."""
    keys = list(keys)
    kept = existing.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def stored_bars(landed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The bars table built from scratch out of landed daily rows.

    Good rows are exchanged once on ``symbol``; the per-(symbol, date)
    deduplication and every later per-symbol window reuse that partitioning,
    so the bar table crosses the network once. A symbol holds at most one row
    per session and fetch, so no partition key can grow without bound.
    """
    rows = watchlist_rows(with_symbol(landed), watchlist)
    return latest_fetch(rows.filter(~bad_row()).repartition("symbol"))


def newest_good_date(landed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row: the newest session among storable rows, from a partial aggregate of the landed rows.

    Equal to the newest date of the stored bars, without deduplicating them.
    """
    rows = watchlist_rows(with_symbol(landed), watchlist).filter(~bad_row())
    return rows.agg(F.max("date").alias("newest"))


def quarantined_rows(landed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Landed rows of watchlist symbols that cannot be stored, with their missing fields."""
    rows = watchlist_rows(with_symbol(landed), watchlist)
    return (rows.filter(bad_row())
            .select("ticker", "symbol", "date", "fetched_at", bad_fields().alias("bad_fields")))


def ingest_counts(landed: DataFrame, watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows found, rows rejected and bars stored per watchlist symbol with landed rows."""
    rows = watchlist_rows(with_symbol(landed), watchlist)
    found = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows_found"),
        F.count_if(bad_row()).alias("rows_bad"))
    saved = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_saved"))
    return (found.join(saved, "symbol", "left")
            .select("symbol", "rows_found", "rows_bad",
                    F.coalesce("rows_saved", F.lit(0)).cast("long").alias("rows_saved")))


def download_audit(landed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What each download (the rows with one ``fetched_at``) changed in the stored bars.

    A download without a storable bar is rejected. The others replace stored bars
    in the order of their fetches: ``added`` counts new sessions, ``revised``
    those with another price or volume than before, ``unchanged`` the rest.
    """
    rows = watchlist_rows(with_symbol(landed), watchlist).filter(~bad_row()).repartition("symbol")
    bars = latest_fetch(rows, ("symbol", "date", "fetched_at")).withColumn("bar", F.struct(*PRICE_FIELDS))
    before = F.lag("bar").over(Window.partitionBy("symbol", "date").orderBy("fetched_at"))
    counts = bars.withColumn("before", before).groupBy("fetched_at").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") != F.col("bar")).alias("revised"),
        F.count_if(F.col("before") == F.col("bar")).alias("unchanged"))
    return landed.select("fetched_at").distinct().join(counts, "fetched_at", "left").select(
        "fetched_at", F.when(F.col("added").isNull(), "rejected").otherwise("stored").alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "revised", "unchanged")])


def daily_download_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return download_audit(read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist"))


def missing_symbols(watchlist: DataFrame, landed: DataFrame) -> DataFrame:
    """Watchlist symbols with no landed row at all, good or bad."""
    return watchlist.select("symbol").join(with_symbol(landed).select("symbol"), "symbol", "left_anti")


def unpivot_tickers(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per (ticker column, date) from a download with one struct column per ticker.

    Rows whose struct is NULL (no data that day) are dropped here; the result
    keeps the raw fields for quarantine.
    """
    ticker_cols = [c for c in wide.columns if c != date_col]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(column_to_symbol(c)).alias("symbol"), F.col(f"`{c}`").alias("bar"))
        for c in ticker_cols]))
    return (wide.select(date_col, stacked.alias("t"))
            .select(F.col("t.symbol").alias("symbol"), F.col(date_col).alias("date"), "t.bar")
            .filter(F.col("bar").isNotNull())
            .select("symbol", "date", *[F.col(f"bar.{f}").alias(f) for f in PRICE_FIELDS]))


def vendor_bars(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the unpivoted download into storable bars and quarantined rows."""
    long = unpivot_tickers(wide)
    good = long.filter(~bad_row()).select(
        "symbol", "date", "open", "high", "low", "close", F.col("volume").cast("long").alias("volume"))
    bad = long.filter(bad_row()).select("symbol", "date", bad_fields().alias("bad_fields"))
    return good, bad


def intraday_bars(landed_minutes: DataFrame) -> DataFrame:
    """One row per (symbol, minute); a minute sent twice keeps its completed copy.

    The completed copy is the one with the greatest volume (NULL or NaN count
    lowest); remaining ties go to the largest close, then open, high and low.
    Minutes are exchanged once on ``symbol``; the per-minute deduplication,
    the session candles and the per-symbol latest candle reuse it.
    """
    m = with_symbol(landed_minutes).repartition("symbol")
    vol_rank = F.when(is_missing("volume"), F.lit(float("-inf"))).otherwise(F.col("volume"))
    best = F.max(F.struct(vol_rank.alias("vr"), "close", "open", "high", "low", "volume")).alias("b")
    return (m.groupBy("symbol", "ts").agg(best)
            .select("symbol", "ts", "b.open", "b.high", "b.low", "b.close", "b.volume"))


# ---------------------------------------------------------------------------
# Jobs over landed tables under ``root``.


def stored_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars table from the landed daily bars of watchlist symbols."""
    return stored_bars(read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist"))


def quarantined_bar_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_rows(read_landed(spark, root, "daily_bars"), read_landed(spark, root, "watchlist"))


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    landed = read_landed(spark, root, "daily_bars")
    wl = read_landed(spark, root, "watchlist")
    return ingest_counts(landed, wl, stored_bars(landed, wl))


def missing_watchlist_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_symbols(read_landed(spark, root, "watchlist"), read_landed(spark, root, "daily_bars"))


def vendor_download_job(spark: SparkSession, root: str) -> DataFrame:
    """Long daily bars from the wide vendor download (quarantined rows left out)."""
    return vendor_bars(read_landed(spark, root, "vendor_download"))[0]


def intraday_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return intraday_bars(read_landed(spark, root, "minute_bars"))


def run_daily_ingest(spark: SparkSession, root: str, warehouse: str) -> dict:
    """Ingest landed daily bars into the stored tables under ``warehouse``.

    Upserts the good rows into ``bars`` (incoming wins), writes bad rows to
    ``bars_quarantine``, and per-symbol ``ingest_counts``.
    Rerunning on the same landed files leaves ``bars`` unchanged. A download
    without a usable bar is rejected before anything is written.
    """
    landed = read_landed(spark, root, "daily_bars")
    wl = read_landed(spark, root, "watchlist")
    incoming = stored_bars(landed, wl)
    if incoming.isEmpty():
        raise ValueError("daily download: no usable bar of a watchlist symbol")
    bars_path = upsert_stored(spark, incoming, warehouse)
    tables.write_table(quarantined_rows(landed, wl), warehouse, "bars_quarantine")
    stored = tables.read_table(spark, warehouse, "bars", schemas.BARS)
    tables.write_table(ingest_counts(landed, wl, stored), warehouse, "ingest_counts")
    return {"bars": bars_path}


def upsert_stored(spark: SparkSession, incoming: DataFrame, warehouse: str) -> str:
    """Upsert into the stored ``bars``; only the months that ``incoming`` has bars of are read and written."""
    existing = tables.rows_beside(spark, warehouse, "bars", schemas.BARS, incoming)
    return tables.write_parts(upsert(existing, incoming), warehouse, "bars")


def run_vendor_ingest(spark: SparkSession, root: str, warehouse: str) -> dict:
    """Upsert the wide vendor download into ``bars``; bad rows go to ``vendor_quarantine``."""
    good, bad = vendor_bars(read_landed(spark, root, "vendor_download"))
    path = upsert_stored(spark, good, warehouse)
    tables.write_table(bad, warehouse, "vendor_quarantine")
    return {"bars": path}


def run_intraday_ingest(spark: SparkSession, root: str, warehouse: str) -> dict:
    """Write the deduplicated ``intraday`` table (empty when nothing landed)."""
    try:
        minutes = read_landed(spark, root, "minute_bars")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        minutes = spark.createDataFrame([], schemas.LANDED_MINUTE_BARS)
    return {"intraday": tables.write_table(intraday_bars(minutes), warehouse, "intraday")}


def warehouse_dir(spark: SparkSession) -> str:
    """Where the stored tables live: ``bourse.warehouse.dir``, or a new folder beside the checkpoints."""
    return spark.conf.get("bourse.warehouse.dir", None) or work_dir(spark, "warehouse")


def ingest_daily_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the landed daily bars with quarantine and counts; returns the stored table."""
    warehouse = warehouse_dir(spark)
    run_daily_ingest(spark, root, warehouse)
    return tables.read_table(spark, warehouse, "bars", schemas.BARS)


def ingest_vendor_download_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the wide vendor download with quarantine; returns the stored bars of its tickers and dates."""
    warehouse = warehouse_dir(spark)
    run_vendor_ingest(spark, root, warehouse)
    keys = vendor_download_job(spark, root).select("symbol", "date")
    return tables.read_table(spark, warehouse, "bars", schemas.BARS).join(keys, ["symbol", "date"], "left_semi")


def ingest_minute_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the intraday table; returns it as stored."""
    return spark.read.parquet(run_intraday_ingest(spark, root, warehouse_dir(spark))["intraday"])


def missing_sql(col: str) -> str:
    """SQL test for NULL or NaN that does not depend on Parquet statistics."""
    return f"({col} IS NULL OR CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN'))"


# Stored bars in SQL: trimmed, upper-cased ticker without one trailing '.NS',
# watchlist symbols only, good rows only, latest fetch per (symbol, date).
STORED_BARS_SQL = """
SELECT symbol, date, open, high, low, close, CAST(volume AS BIGINT) AS volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
              ORDER BY fetched_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC) AS rn
  FROM (
    SELECT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') AS symbol, *
    FROM daily_bars) l
  WHERE symbol IN (SELECT symbol FROM watchlist)
    AND NOT ({missing})
) t WHERE rn = 1
""".format(missing=" OR ".join(missing_sql(c) for c in PRICE_FIELDS))

# Intraday table in SQL: one row per (symbol, minute), greatest usable volume first.
INTRADAY_SQL = """
SELECT symbol, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY
      CASE WHEN volume IS NULL OR CAST(volume AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE volume END
        DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) AS rn
  FROM (SELECT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') AS symbol, * FROM minute_bars) m
) t WHERE rn = 1
"""


# Rows of watchlist symbols with a missing field, and the missing fields.
QUARANTINED_BAR_ROWS_SQL = """
SELECT ticker, symbol, date, fetched_at,
  concat_ws(',', {fields}) AS bad_fields
FROM (SELECT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') AS symbol, * FROM daily_bars) l
WHERE symbol IN (SELECT symbol FROM watchlist) AND ({missing})
""".format(fields=", ".join(f"CASE WHEN {missing_sql(c)} THEN '{c}' END" for c in PRICE_FIELDS),
           missing=" OR ".join(missing_sql(c) for c in PRICE_FIELDS))

MISSING_WATCHLIST_SYMBOLS_SQL = """
SELECT symbol FROM watchlist
WHERE symbol NOT IN (SELECT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') FROM daily_bars)
"""

INGEST_COUNTS_SQL = f"""
WITH l AS (
  SELECT regexp_replace(upper(trim(ticker, ' \t\n\r')), '\\.NS$', '') AS symbol, * FROM daily_bars),
f AS (
  SELECT symbol, count(*) AS rows_found,
    count(*) FILTER (WHERE {" OR ".join(missing_sql(c) for c in PRICE_FIELDS)}) AS rows_bad
  FROM l WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY symbol),
s AS (SELECT symbol, count(*) AS rows_saved FROM ({STORED_BARS_SQL}) b GROUP BY symbol)
SELECT f.symbol, rows_found, rows_bad, coalesce(rows_saved, 0) AS rows_saved
FROM f LEFT JOIN s ON f.symbol = s.symbol
"""

VENDOR_BARS_SQL = """
SELECT upper(regexp_replace(col, '_ns$', '')) AS symbol, date,
  bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close, CAST(bar.volume AS BIGINT) AS volume
FROM (UNPIVOT vendor_download ON COLUMNS(* EXCLUDE (date)) INTO NAME col VALUE bar) u
WHERE bar IS NOT NULL AND NOT ({missing})
""".format(missing=" OR ".join(missing_sql(f"bar.{c}") for c in PRICE_FIELDS))
