"""Readers for landed tables: one Parquet file (or folder) per table under a root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``name.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a landed table with its explicit schema.

    Filters and projections applied afterwards are pushed into the Parquet scan.
    Tables without a declared schema (such as the vendor download, whose columns
    are one per ticker) are read with the file's own schema. ``fmt`` also
    accepts ``csv`` (with a header) and ``json`` for files landed in those
    formats, under ``<root>/<name>.<fmt>``.
    """
    schema = schemas.LANDED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "csv":
        return reader.option("header", True).csv(os.path.join(root, f"{name}.csv"))
    if fmt == "json":
        return reader.json(os.path.join(root, f"{name}.json"))
    raise ValueError(f"unsupported landed format: {fmt}")


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by a job; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # absent path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
