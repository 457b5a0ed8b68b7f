"""Helpers to run a streaming job to completion over landed files.

Streams read landed Parquet files with an explicit schema. ``run_available``
processes everything available (``availableNow``), honouring the per-trigger
file limit so micro-batches stay bounded, and returns when done; rerunning with
the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed files are bounded in size, so a bounded number of files per trigger
# bounds every micro-batch (and every per-key group inside it).
DEFAULT_FILES_PER_TRIGGER = 32


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or a single landed file), oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer, checkpoint: str, timeout_s: int | None = None):
    """Start ``writer`` with ``checkpoint``, process all available input, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination(timeout_s)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
