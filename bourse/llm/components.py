"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import work_dir


def _stored(links: DataFrame, folder: str) -> tuple[DataFrame, tuple]:
    """The links written to the shared folder, with a count and a sum of hashes to compare them by."""
    links.write.parquet(folder)
    links = links.sparkSession.read.parquet(folder)
    mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(mark)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) that isn't the smallest of its component: ``node`` and ``root``.

    Large-star and small-star rounds hang every node under ever smaller
    neighbours, until each hangs directly under the smallest node it can reach.
    The links of every round are written to the shared checkpoint folder, so a
    lost executor costs one round. Null ends and links to oneself are left out.
    """
    folder = work_dir(links.sparkSession, "links")
    # a > b from here on
    links, mark = _stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), f"{folder}/0")
    for turn in range(1, 1000):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        before = mark
        links, mark = _stored(small.select("l.*").filter("a != b").distinct(), f"{folder}/{turn}")
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
