"""Find documents with the same text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_128(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, text: Column, prefer: Column | None = None, id_column: str = "doc_id",
                     content_hash: Callable[[Column], Column] = hash_128, order: Column | None = None) -> DataFrame:
    """Group documents whose ``text`` is the same, byte for byte.

    Rows are dealt out by a 128-bit hash of the text and grouped by hash and text
    together, so that two texts with one hash stay apart. Copies meet in the task
    that reads them first, and a text with very many copies is sent on once by
    each task. Returns one row per document: the id, ``keep_id`` (the copy with
    the largest ``prefer``, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty, and so are copies of each other;
    a null id is kept only if its group has no other. With ``order``, its smallest
    value takes the place of the smallest id, and the id decides between equal ones.
    """
    rank = F.lit(0) if prefer is None else F.coalesce(prefer, F.lit(0))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       (-rank).cast("long").alias("rank"), *([] if order is None else [order.alias("order")])).withColumn("hash", content_hash(F.col("text")))
    ties = ["id"] if order is None else ["order", "id"]
    best = F.struct(F.col(ties[0]).isNull().alias("no_id"), "rank", *ties)
    groups = (rows.groupBy("hash", "text").agg(F.count(F.lit(1)).alias("group_size"), F.min(best).alias("best"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "group_size",
                      F.col("best.id").alias("keep_id")))
    members = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
