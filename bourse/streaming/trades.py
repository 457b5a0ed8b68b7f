"""One-minute bars built live from the trade stream.

The price guard judges every update first. Each micro-batch then stores its
judged updates by the hour they belong to and builds the bars of those hours
anew, so a late trade revises its minute, an update delivered again counts once,
and a repeated batch changes nothing. Other hours are neither read nor written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import missing_to_null
from ..functions.signals import is_price_jump
from ..session import work_dir
from ..sources.landed import read_stored, table_path
from .prices import guard_batches
from .runner import DEFAULT_FILES_PER_TRIGGER

BARS = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, trades long"
UPDATES = "seq long, symbol string, ts timestamp, price double, volume long, trade boolean"


def is_trade(limit: float = 0.20) -> Column:
    """A price above 0 that the guard accepted, or a late one near the last accepted price."""
    near = ~F.coalesce(is_price_jump("price", missing_to_null("good_price"), limit), F.lit(False))
    return (F.col("price") > 0) & (F.col("status").isin("accepted", "shift") | ((F.col("status") == "stale") & near))


def minute_bars(updates: DataFrame) -> DataFrame:
    """Bars of the minutes with a trade, from the updates of several micro-batches, marked by ``is_trade``.

    Of an update delivered again the first ``batch`` counts. Copies share symbol and
    minute, so the updates are shuffled once for both groupings.
    """
    dealt = updates.withColumn("minute", F.date_trunc("minute", "ts")).repartition("symbol", "minute")
    first = dealt.groupBy("symbol", "minute", "seq").agg(
        F.min_by(F.struct("ts", "price", "volume", "trade"), "batch").alias("u")).filter("u.trade")
    place = F.struct("u.ts", "seq")
    return first.groupBy("symbol", "minute").agg(
        F.min_by("u.price", place).alias("open"), F.max("u.price").alias("high"), F.min("u.price").alias("low"),
        F.max_by("u.price", place).alias("close"), F.sum("u.volume").alias("volume"), F.count(F.lit(1)).alias("trades")
    ).withColumnRenamed("minute", "ts")


def hour_of(ts: str) -> Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def run_trade_bars(spark: SparkSession, source: str, out_dir: str, limit: float = 0.20, max_rejections: int | None = 10,
                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> str:
    """Keep the bars of the price updates landed under ``source`` up to date; returns the folder of the bars.

    The table is stored by hour and is current after every micro-batch. The
    offsets lie in ``out_dir``, so a restart goes on where the last run stopped.
    """
    updates, bars = os.path.join(out_dir, "updates"), os.path.join(out_dir, "bars")

    def store(rows: DataFrame, *parts: str) -> None:
        path = updates if "batch" in parts else bars
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    def revise(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select("seq", "symbol", "ts", "price", "volume", F.coalesce(is_trade(limit), F.lit(False)).alias("trade"))
        store(marked.withColumn("hour", hour_of("ts")).withColumn("batch", F.lit(batch_id)), "hour", "batch")
        hours = [r[0] for r in batch.select(hour_of("ts")).distinct().collect()]
        if hours:
            held = (spark.read.schema(f"{UPDATES}, hour string, batch int").option("basePath", updates)
                    .parquet(*[os.path.join(updates, f"hour={h}") for h in hours]))
            store(minute_bars(held).withColumn("hour", hour_of("ts")), "hour")

    guard_batches(spark, source, out_dir, limit, max_files_per_trigger, max_rejections, revise)
    return bars


def stream_trade_bars_job(spark: SparkSession, root: str) -> DataFrame:
    bars = run_trade_bars(spark, table_path(root, "price_updates"), work_dir(spark, "trade-bars"))
    return read_stored(spark, bars, f"{BARS}, hour string").drop("hour")
