"""Stored tables: Parquet folders that Spark writes, in parts small enough to be replaced alone.

Bars are kept by month and articles by a bucket of their URL. An update reads
and rewrites only the parts its own rows fall in, with Spark's dynamic partition
overwrite: new files are staged beside the table and take the place of the old
ones when the job commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .landed import read_stored

URL_BUCKETS = 64


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def column_names(schema: StructType | str) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fieldNames()


def month_of(date: str) -> Column:
    return F.date_format(date, "yyyy-MM")


def bucket_of(url: str) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(URL_BUCKETS)).cast("int")


# The part that each row of a table is stored in: the name of the partition column and its value.
PARTS = {"bars": ("month", "date", month_of), "news_articles": ("url_bucket", "url", bucket_of)}


def read_table(spark: SparkSession, warehouse: str, name: str, schema) -> DataFrame:
    """A stored table; an absent one reads as empty."""
    return read_stored(spark, table_dir(warehouse, name), schema).select(*column_names(schema))


def rows_beside(spark: SparkSession, warehouse: str, name: str, schema, incoming: DataFrame) -> DataFrame:
    """The stored rows of those parts only that rows of ``incoming`` belong to."""
    part, column, value = PARTS[name]
    touched = [r[0] for r in incoming.select(value(column)).distinct().collect()]  # months, or URL_BUCKETS at most
    stored = read_stored(spark, table_dir(warehouse, name), schema)
    if part in stored.columns:
        stored = stored.filter(F.col(part).isin(touched))
    return stored.select(*column_names(schema))


def write_table(df: DataFrame, warehouse: str, name: str) -> str:
    """Replace a whole table that ``df`` doesn't read."""
    df.write.mode("overwrite").parquet(table_dir(warehouse, name))
    return table_dir(warehouse, name)


def write_parts(df: DataFrame, warehouse: str, name: str, mode: str = "overwrite") -> str:
    """Replace the parts that ``df`` has rows in, or add its rows to them with ``mode`` 'append'."""
    part, column, value = PARTS[name]
    (df.withColumn(part, value(column)).hint("rebalance", F.col(part)).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table_dir(warehouse, name)))
    return table_dir(warehouse, name)
