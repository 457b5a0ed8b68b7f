"""Interleave the sources of a corpus at target weights with a proportionate fair schedule."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.running import with_start
from bourse.session import work_dir

BLOCK_BYTES = 64 * 1024
# Sources take turns of a part of a block, since the splits of the schedule may
# together put a source up to two turns off its share.
TURNS_PER_BLOCK = 4
SCALE_BITS = 50  # weights are whole multiples of 2 ** -50
NEVER = 1 << 60  # the first turn of sources without a weight


def smoothed_weights(docs: DataFrame, power: float = 0.7, source_column: str = "source",
                     text_column: str = "text") -> DataFrame:
    """Target weights in proportion to each source's bytes to the ``power``.

    A power below 1 lifts small sources. Returns ``source`` and ``weight`` for
    every source; documents without one count as a source of their own.
    """
    size = F.octet_length(F.coalesce(F.col(text_column), F.lit(""))) + 1
    by_source = (docs.select(F.col(source_column).alias("source"), size.cast("double").alias("size"))
                 .groupBy("source").agg(F.pow(F.sum("size"), F.lit(power)).alias("weight")))
    total = by_source.agg(F.sum("weight").alias("total"))
    return by_source.join(F.broadcast(total)).select("source", (F.col("weight") / F.col("total")).alias("weight"))


def weight_table(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The weights as a table; what they leave of 1 goes to the null source."""
    if any(w <= 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be positive and sum to 1 at most")
    rest = 1 - sum(weights.values())
    rows = [{"source": s, "weight": w} for s, w in [*weights.items(), *[(None, rest)] * (rest > 1e-9)]]
    return docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), "array<struct<source string, weight double>>")))


def schedule(weights: DataFrame) -> DataFrame:
    """Each stream's ``path`` through a tree of two-way splits, from the stream up to the whole mix.

    The streams lie side by side on a line, each as long as its weight, and the
    heavier ones first. Halving the line again and again, until each middle is
    alone, gives the tree. A step of the path has the weight of the ``whole`` node,
    that of the ``part`` which holds the stream, and whether it is the ``first``.
    """
    streams = weights.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("*")).alias("stream"),
        F.greatest(F.lit(1), F.round(F.col("weight") * (1 << SCALE_BITS))).cast("long").alias("units")) \
        .withColumn("bits", F.length(F.bin("units")))
    heavier = Window.orderBy(F.desc("bits")).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each power of 2, so at most 51.
    before = streams.groupBy("bits").agg(F.sum("units").alias("total")).select(
        "bits", F.coalesce(F.sum("total").over(heavier), F.lit(0)).alias("before"))
    middle = 2 * (F.col("before") + F.col("start")) + F.col("units")
    cells = (with_start(streams, "bits", F.col("units"), "stream", "start").join(F.broadcast(before), "bits")
             .select("stream", "units", middle.alias("middle"),
                     F.explode(F.sequence(F.col("bits") - 1, F.lit(SCALE_BITS + 2))).alias("level"))
             .withColumn("cell", F.expr("shiftright(middle, level)")))
    nodes = cells.groupBy("level", "cell").agg(F.sum("units").alias("weight"))
    return (cells.join(nodes, ["level", "cell"])
            .groupBy("stream").agg(F.sort_array(F.collect_list(F.struct("level", "weight", "cell"))).alias("n"))
            .select("stream", F.expr("""
                filter(transform(sequence(1, size(n) - 1), i -> struct(
                    CAST(n[i].weight AS DECIMAL(17, 0)) AS whole, CAST(n[i - 1].weight AS DECIMAL(17, 0)) AS part,
                    CAST(n[i - 1].cell % 2 = 0 AS INT) AS first)), x -> x.whole > x.part)""").alias("path")))


def mix_order(docs: DataFrame, weights: DataFrame | dict[str, float], block_bytes: int = BLOCK_BYTES,
              id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Give every document its place in a mix of the sources at target ``weights``.

    Each source is shuffled and cut into turns of a part of ``block_bytes``. At
    every node of the tree (see ``schedule``) the two parts share the node's turns
    by rounding, so turn i of a part with share p is the node's turn
    (i + 1/2) / p, rounded down, or up less one for the first part: each of the
    node's turns goes to one of them. Every source's place follows from its weight
    and turn number alone, for any number of sources and turns.

    Returns the id, the source, ``bytes``, ``block`` (within the source), ``slot``
    (of ``block_bytes`` of the mix) and ``slot_offset``: the mix is the order
    (slot, slot_offset, id). While all sources last, each is less than one block
    from its target at every slot. When a source is used up its turns stay empty
    and the others go on in their proportions; no document is left out or
    repeated. ``weights`` are shares of 1, by source or as a table of ``source``
    and ``weight``. Sources that a dict doesn't list and null sources share the
    weight that it leaves; sources without any weight come after all others. Null
    and empty texts take one byte.
    """
    source = F.col(source_column)
    listed = source.isNotNull()
    if isinstance(weights, dict):
        listed, weights = source.isin(list(weights)), weight_table(docs, weights)
    # Written, the weights are summed once, and Spark knows whether the paths are few enough to broadcast.
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mix")
    weights.write.parquet(f"{folder}/weights")
    schedule(spark.read.parquet(f"{folder}/weights")).write.parquet(f"{folder}/paths")
    rows = docs.select(
        F.col(id_column), source.alias("source"),
        (F.octet_length(F.coalesce(F.col(text_column), F.lit(""))) + 1).cast("long").alias("bytes"),
        F.when(listed, F.concat(F.lit("="), source)).otherwise("*").alias("stream"))
    placed = with_start(rows, "stream", F.col("bytes"), id_column, "start")
    size = max(1, block_bytes // TURNS_PER_BLOCK)
    # In whole numbers: 2 i + 1 halves, times whole / part.
    turn = F.expr("""aggregate(path, turn, (i, x) ->
        ((2 * CAST(i AS DECIMAL(19, 0)) + 1) * x.whole - x.first) div (2 * x.part))""")
    return (placed.withColumn("turn", F.expr(f"start div {size}"))
            .join(spark.read.parquet(f"{folder}/paths"), "stream", "left")
            .withColumn("at", F.coalesce(turn, F.col("turn") + NEVER))
            .withColumn("block", F.expr(f"start div {block_bytes}"))
            .withColumn("slot", F.expr(f"at div {TURNS_PER_BLOCK}"))
            .withColumn("slot_offset", F.pmod("at", F.lit(TURNS_PER_BLOCK)) * size + F.pmod("start", F.lit(size)))
            .select(id_column, "source", "bytes", "block", "slot", "slot_offset"))


def mixed(docs: DataFrame, weights: DataFrame | dict[str, float], id_column: str = "doc_id", **options) -> DataFrame:
    """The documents themselves, with all their columns, sorted into the mix.

    Rows without an id come first.
    """
    place = mix_order(docs, weights, id_column=id_column, **options).filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("placed"), F.struct("slot", "slot_offset", id_column).alias("place"))
    return (docs.join(place, docs[id_column] == place["placed"], "left")
            .sort(place["place"]).drop(place["placed"], place["place"]))
