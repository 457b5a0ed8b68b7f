"""Stable shards for documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.running import with_start


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards`` of them, without a ring table.

    A key starts in shard 0 and jumps ahead each time a growing shard count would
    move it; the shard it stands in when the next jump passes ``shards`` is its
    own. The draw for a jump depends only on the key and the shard it leaves, so
    with one more shard a key either stays or moves into the new one. Null keys
    share one shard.
    """
    def jump(state: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.least(F.floor((at + 1) / draw), F.lit(shards)).cast("long")
        return F.struct(at.alias("shard"), ahead.alias("next"))

    first = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first,
                       lambda state, _: F.when(state["next"] < shards, jump(state)).otherwise(state),
                       lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns the id, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if there were one more. A null text counts as
    empty. Equal texts with different ids are placed independently. Other columns
    are not read, so their names can't clash.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.col(id_column)
    placed = docs.select(key, (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"),
                         jump_shard(key, shards).alias("shard"),
                         jump_shard(key, shards + 1).alias("grown_shard"))
    return with_start(placed, "shard", F.lit(1), id_column, "slot").select(
        id_column, "size", "text_crc32", "shard", "slot", "grown_shard")
