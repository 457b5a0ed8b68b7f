"""Streaming live signals: recompute the signal of symbols whose minutes changed.

Every micro-batch updates the session candles it touches. The first batch
computes every watchlist symbol's signal; later ones recompute the symbols in the
batch from their candles, the daily bars, market data and the saved direction
model, and replace their rows in the signal table (one folder per batch). When the
newest session moves on, so does the history that signals are based on, and all
symbols are computed anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.symbols import to_symbol
from ..plans.direction import fitted_model, live_signals
from ..plans.ingest import stored_bars
from ..plans.quotes import stitched_series
from ..session import work_dir
from ..sources.landed import read_landed, table_path
from .candles import current_candles, update_candles
from .runner import DEFAULT_FILES_PER_TRIGGER, read_stream, run_available


def run_signal_stream(spark: SparkSession, root: str, out_dir: str,
                      max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, source: str | None = None) -> str:
    """Keep ``out_dir/signals/batch=N`` current as minute bars stream in; returns the signals folder."""
    model, stats = fitted_model(spark, root)[:2]
    minutes = read_stream(spark, source or table_path(root, "minute_bars"), schemas.LANDED_MINUTE_BARS,
                          max_files_per_trigger)
    watchlist = read_landed(spark, root, "watchlist")
    macro = read_landed(spark, root, "macro_closes")
    bars_path = work_dir(spark, "signal-bars")
    stored_bars(read_landed(spark, root, "daily_bars"), watchlist).write.parquet(bars_path)
    bars = spark.read.parquet(bars_path)
    last_bar = bars.agg(F.max("date")).first()[0]
    sink, signals = os.path.join(out_dir, "candles"), os.path.join(out_dir, "signals")

    def newest_session(last_batch: int):
        newest = current_candles(spark, sink, last_batch).agg(F.max("date")).first()[0]
        return max((d for d in (newest, last_bar) if d is not None), default=None)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        update_candles(batch, batch_id, out_dir)
        newest = newest_session(batch_id)
        targets = watchlist.select("symbol")
        partly = batch_id > 0 and newest_session(batch_id - 1) == newest
        if partly:
            targets = targets.join(batch.select(to_symbol("ticker").alias("symbol")), "symbol", "left_semi")
        series = stitched_series(bars.join(targets, "symbol", "left_semi"),
                                 current_candles(spark, sink, batch_id).join(targets, "symbol", "left_semi"),
                                 newest=spark.range(1).select(F.lit(newest).cast("date").alias("__t")))
        fresh = live_signals(watchlist.join(targets, "symbol", "left_semi"), series, macro, model, stats)
        if partly:
            before = spark.read.parquet(os.path.join(signals, f"batch={batch_id - 1}"))
            fresh = before.join(targets.select(F.upper("symbol").alias("symbol")), "symbol", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(os.path.join(signals, f"batch={batch_id}"))
        batch.unpersist()

    run_available(minutes.writeStream.foreachBatch(update), os.path.join(out_dir, "_checkpoint"))
    return signals


def latest_signals(spark: SparkSession, signals: str) -> DataFrame:
    """The signal table as of the newest committed micro-batch."""
    df = spark.read.parquet(signals)
    last = df.agg(F.max("batch").alias("b"))
    return df.join(F.broadcast(last), df["batch"] == last["b"]).drop("batch", "b")


def stream_live_signals_job(spark: SparkSession, root: str) -> DataFrame:
    folder = run_signal_stream(spark, root, work_dir(spark, "signal-stream"))
    return latest_signals(spark, folder)
