"""Streaming session candles from one-minute bars.

Minutes arrive in any order, days apart. Every micro-batch stores its minutes by
exchange day and computes the candles of the sessions it touches anew, from all
their stored minutes. So a late minute counts like any other, the open session is
visible before it ends, and a repeated batch only rewrites its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.symbols import to_symbol
from ..functions.time import local_date
from ..plans.ingest import intraday_bars
from ..plans.quotes import session_candles
from ..session import work_dir
from ..sources.landed import table_path
from .runner import DEFAULT_FILES_PER_TRIGGER, read_stream, run_available

CANDLES = ("symbol string, date date, open double, high double, low double, close double, "
           "volume long, minutes int, batch int")
STORED_MINUTES = T.StructType(schemas.LANDED_MINUTE_BARS.fields + [
    T.StructField("batch", T.IntegerType()), T.StructField("day", T.DateType())])


def update_candles(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the minutes of a micro-batch and write the candles of the sessions it touches."""
    spark, store = batch.sparkSession, os.path.join(out_dir, "minutes")
    (batch.withColumn("day", local_date("ts")).write.mode("overwrite").partitionBy("day")
     .parquet(os.path.join(store, f"batch={batch_id}")))
    stored = spark.read.schema(STORED_MINUTES).parquet(store).filter(F.col("batch") <= batch_id)
    stored = stored.withColumn("symbol", to_symbol("ticker"))
    # A batch has few exchange days; they prune the folders that are read.
    touched = stored.filter(F.col("batch") == batch_id).select("symbol", "day").distinct()
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    minutes = stored.filter(F.col("day").isin(days)).join(touched, ["symbol", "day"], "left_semi")
    (session_candles(intraday_bars(minutes.drop("symbol", "day", "batch"))).write.mode("overwrite")
     .parquet(os.path.join(out_dir, "candles", f"batch={batch_id}")))


def run_session_candles(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> str:
    """Stream candles into ``out_dir/candles``, one folder per micro-batch (rewritten on replay)."""
    stream = read_stream(spark, source, schemas.LANDED_MINUTE_BARS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: update_candles(batch, batch_id, out_dir)),
                  os.path.join(out_dir, "_checkpoint"))
    return os.path.join(out_dir, "candles")


def current_candles(spark: SparkSession, sink: str, last_batch: int | None = None) -> DataFrame:
    """The newest candle per (symbol, date), as of ``last_batch`` or now."""
    try:
        emitted = spark.read.schema(CANDLES).parquet(sink)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        emitted = spark.createDataFrame([], CANDLES)
    if last_batch is not None:
        emitted = emitted.filter(F.col("batch") <= last_batch)
    cols = ["open", "high", "low", "close", "volume", "minutes"]
    return emitted.groupBy("symbol", "date").agg(F.max_by(F.struct(*cols), "batch").alias("c")).select(
        "symbol", "date", *[F.col(f"c.{c}").alias(c) for c in cols])


def stream_session_candles_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "session-candles")
    sink = run_session_candles(spark, table_path(root, "minute_bars"), out)
    return current_candles(spark, sink)
