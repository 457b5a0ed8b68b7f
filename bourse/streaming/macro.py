"""The last valid macro panel, kept while new downloads stream in.

Market-wide instruments are downloaded every few minutes, and a download can
come back short. A short one is rejected as a whole, and the panel accepted
last is served on, marked as stale once it is too old.

Each micro-batch leaves three tables in the output folder: ``served/batch=N``,
the whole panel in force after it, which the next one starts from; ``statuses``,
one row per download; and ``panels``, what it accepted. A replayed micro-batch
writes its own folders again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..plans.macro import MODEL_INSTRUMENTS, close_panel
from .runner import DEFAULT_FILES_PER_TRIGGER, read_stream, run_available

MIN_ROWS = 10  # dates in a panel
TTL_SECONDS = 600
PRICES = ", ".join(f"{i} double" for i in MODEL_INSTRUMENTS)
PANEL = f"download long, received_at timestamp, date date, {PRICES}"
STATUSES = f"download long, accepted boolean, status string, age_seconds long, served_date date, {PRICES}"


def freshness(age_seconds: Column, ttl_seconds: int) -> Column:
    return F.when(age_seconds.isNull(), "unavailable").when(age_seconds < ttl_seconds, "fresh").otherwise("stale")


def accepted_panels(downloads: DataFrame, min_rows: int) -> DataFrame:
    """The close panel of every download that has at least ``min_rows`` dates."""
    key = ("download", "received_at")
    panel = close_panel(downloads.select(*key, F.inline("closes")), by=key)
    return (panel.withColumn("dates", F.count(F.lit(1)).over(Window.partitionBy(*key)))
            .filter(F.col("dates") >= min_rows).drop("dates"))


def newest_panel(panels: DataFrame) -> DataFrame:
    """The rows of the panel that arrived last."""
    last = panels.agg(F.max(F.struct("received_at", "download")).alias("last"))
    return panels.join(F.broadcast(last), F.struct("received_at", "download") == F.col("last"), "left_semi")


def download_statuses(downloads: DataFrame, panels: DataFrame, ttl_seconds: int) -> DataFrame:
    """What is served right after each download: the newest of ``panels`` that had arrived by then.

    Put in one order are only the downloads themselves, one small row each.
    """
    last_rows = panels.groupBy("download", "received_at").agg(
        F.max_by(F.struct("received_at", F.col("date").alias("served_date"), *MODEL_INSTRUMENTS), "date").alias("panel"))
    so_far = Window.orderBy("received_at", "download").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (downloads.select("download", "received_at", F.lit(True).alias("new"))
            .join(last_rows, ["download", "received_at"], "full")
            .withColumn("served", F.last("panel", ignorenulls=True).over(so_far)))
    age = F.unix_seconds("received_at") - F.unix_seconds("served.received_at")
    return seen.filter("new").select(
        "download", F.col("panel").isNotNull().alias("accepted"), freshness(age, ttl_seconds).alias("status"),
        age.alias("age_seconds"), "served.served_date", *[f"served.{i}" for i in MODEL_INSTRUMENTS])


def run_macro_downloads(spark: SparkSession, source: str, out_dir: str, min_rows: int = MIN_ROWS,
                        ttl_seconds: int = TTL_SECONDS,
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Take in the downloads that have landed under ``source`` since the last run with the same ``out_dir``.

    Downloads are expected in the order of their arrival; one that was delivered
    again changes nothing.
    """
    def folder(table: str, batch_id: int) -> str:
        return os.path.join(out_dir, table, f"batch={batch_id}")

    def serve(batch: DataFrame, batch_id: int) -> None:
        downloads = batch.dropDuplicates(["download"])
        accepted_panels(downloads, min_rows).write.mode("overwrite").parquet(folder("panels", batch_id))
        panels = spark.read.schema(PANEL).parquet(folder("panels", batch_id))
        if batch_id:  # a missing folder is an error here: the panel in force would be lost
            panels = panels.unionByName(spark.read.schema(PANEL).parquet(folder("served", batch_id - 1))).distinct()
        download_statuses(downloads, panels, ttl_seconds).write.mode("overwrite").parquet(folder("statuses", batch_id))
        newest_panel(panels).coalesce(1).write.mode("overwrite").parquet(folder("served", batch_id))

    stream = read_stream(spark, source, schemas.MACRO_DOWNLOADS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(serve), os.path.join(out_dir, "_checkpoint"))


def handled_downloads(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per download, as things stood once it was first handled."""
    rows = spark.read.schema(f"{STATUSES}, batch int").parquet(os.path.join(out_dir, "statuses"))
    columns = [c for c in rows.columns if c not in ("download", "batch")]
    return rows.groupBy("download").agg(F.min_by(F.struct(*columns), "batch").alias("first")).select("download", "first.*")


def served_panel(spark: SparkSession, out_dir: str, as_of: Column, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The panel in force, a row per date, with its age at ``as_of`` and whether it is fresh; no row if there is none."""
    rows = spark.read.schema(f"{PANEL}, batch int").parquet(os.path.join(out_dir, "served"))
    newest = newest_panel(rows.dropDuplicates(["download", "date"]))
    age = F.unix_seconds(as_of) - F.unix_seconds("received_at")
    return newest.select("date", *MODEL_INSTRUMENTS, age.alias("age_seconds"), freshness(age, ttl_seconds).alias("status"))
