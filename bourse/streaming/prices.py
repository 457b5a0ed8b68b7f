"""Streaming price guard and the quote snapshot it feeds."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.price_guard import (GUARD_OUTPUT, JUDGED, first_statuses, guard_in_pieces, level_shifts, new_state,
                                     newest_accepted, snapshot_freshness)
from ..session import work_dir
from ..sources.landed import read_landed, table_path
from .runner import DEFAULT_FILES_PER_TRIGGER, read_stream, run_available


def guard_batches(spark: SparkSession, source: str, out_dir: str, limit: float, max_files_per_trigger: int | None,
                  max_rejections: int | None, use: Callable[[DataFrame, int], None]) -> None:
    """Guard the price updates landed under ``source`` and pass every micro-batch on to ``use``.

    ``out_dir/judged`` holds each micro-batch's updates with their statuses, and the
    state that its symbols were left in, which the next one starts from.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        folder = lambda n: os.path.join(out_dir, "judged", f"batch={n}")
        state = None
        if batch_id:  # a missing folder is an error here: last accepted prices would be forgotten
            state = new_state(spark.read.schema(JUDGED).parquet(folder(batch_id - 1)))
        guard_in_pieces(batch, state, limit, max_rejections).write.mode("overwrite").parquet(folder(batch_id))
        use(spark.read.schema(JUDGED).parquet(folder(batch_id)).filter(F.col("status").isNotNull()), batch_id)

    stream = read_stream(spark, source, schemas.PRICE_UPDATES, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(judge), os.path.join(out_dir, "_checkpoint"))


def run_price_guard(spark: SparkSession, source: str, out_dir: str, limit: float = 0.20,
                    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                    max_rejections: int | None = None) -> str:
    """Guard the price updates landed under ``source``; returns the folder of judged micro-batches.

    ``out_dir/_checkpoint`` holds the offsets, so a rerun after a stop neither
    loses nor repeats updates. With ``max_rejections``, a symbol that really moved
    to a new level, as after a split, is not rejected for good: after so many
    rejections in a row its next price is accepted, with the status ``shift``.
    """
    guard_batches(spark, source, out_dir, limit, max_files_per_trigger, max_rejections, lambda batch, batch_id: None)
    return os.path.join(out_dir, "judged")


def guarded_updates(spark: SparkSession, sink: str) -> DataFrame:
    """One row per update of a guarded stream; one delivered again keeps its first status."""
    judged = spark.read.schema(f"{GUARD_OUTPUT}, batch int").parquet(sink)
    return first_statuses(judged.filter(F.col("status").isNotNull()))


def run_quote_snapshot(spark: SparkSession, source: str, out_dir: str, ttl_seconds: int = 60,
                       limit: float = 0.20, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                       max_rejections: int | None = None) -> str:
    """Keep the newest accepted price per symbol in ``out_dir/snapshot``, one version per micro-batch.

    Each micro-batch merges its accepted prices into the previous snapshot (the
    newest arrival wins), so the table is current after every batch and a
    restart resumes from the checkpoint.
    """
    snap_dir = os.path.join(out_dir, "snapshot")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = newest_accepted(batch)
        merged = new
        if batch_id:  # a missing folder is an error here: symbols without a price in this batch would be lost
            prev = spark.read.schema(SNAPSHOT_SCHEMA).parquet(os.path.join(snap_dir, f"batch={batch_id - 1}"))
            merged = prev.join(new.select("symbol"), "symbol", "left_anti").unionByName(new)
        merged.write.mode("overwrite").parquet(os.path.join(snap_dir, f"batch={batch_id}"))

    guard_batches(spark, source, out_dir, limit, max_files_per_trigger, max_rejections, merge)
    return snap_dir


SNAPSHOT_SCHEMA = "symbol string, price double, ts timestamp, received_at timestamp, seq long"


def latest_snapshot(spark: SparkSession, snap_dir: str) -> DataFrame:
    """The snapshot table as of the newest committed micro-batch."""
    df = spark.read.parquet(snap_dir)
    last = df.agg(F.max("batch").alias("b"))
    return df.join(F.broadcast(last), df["batch"] == last["b"]).drop("batch", "b")


def stream_price_guard_job(spark: SparkSession, root: str) -> DataFrame:
    """Guard statuses of every update, computed by the streaming job over the landed file."""
    out = work_dir(spark, "price-guard")
    sink = run_price_guard(spark, table_path(root, "price_updates"), out)
    return guarded_updates(spark, sink).select("seq", "symbol", "ts", "price", "status", "good_price")


def stream_price_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose price moved to a new level: ten rejections in a row make the next price good."""
    sink = run_price_guard(spark, table_path(root, "price_updates"), work_dir(spark, "level-shifts"), max_rejections=10)
    return level_shifts(guarded_updates(spark, sink))


def stream_quote_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Freshness-tagged newest accepted price per watchlist symbol, from the streamed snapshot table."""
    snap_dir = run_quote_snapshot(spark, table_path(root, "price_updates"), work_dir(spark, "quote-snapshot"))
    return snapshot_freshness(latest_snapshot(spark, snap_dir), read_landed(spark, root, "price_updates"),
                              read_landed(spark, root, "watchlist"))
