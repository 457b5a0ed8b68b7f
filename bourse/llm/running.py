"""Running totals over groups that may be larger than one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A group is cut into this many parts, so that a group with a third of all rows
# is still summed by many tasks. The totals of the parts are one small row each.
PARTS = 1024


def with_start(rows: DataFrame, group: str, size: Column, order: str, start: str) -> DataFrame:
    """Add ``start``: the summed ``size`` of the rows of the same ``group`` that come before.

    Rows of a group are in the order (part, ``order``), where the part is a hash
    of ``order``: a fixed shuffle of the group, the same in every run. ``group``
    must not be null; rows with a null ``order`` come first in their part.
    """
    cut = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), F.col(order)), F.lit(PARTS)).cast("int")) \
              .withColumn("_size", size.cast("long"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_part = earlier.partitionBy(group, "_part").orderBy(order)
    before_part = earlier.partitionBy(group).orderBy("_part")
    parts = (cut.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
             .withColumn("_before", F.coalesce(F.sum("_total").over(before_part), F.lit(0)))
             .drop("_total"))
    inside = cut.withColumn("_inside", F.coalesce(F.sum("_size").over(in_part), F.lit(0)))
    return (inside.join(parts, [group, "_part"])
            .withColumn(start, F.col("_before") + F.col("_inside"))
            .drop("_part", "_size", "_inside", "_before"))
