"""Remove long passages that occur more than once in a corpus.

The words of each document are recompressed in rounds: a name is given to every
pair of neighbours whose first is a left and whose second a right symbol. Names
and sides are hashes, so all tasks give the same ones without a shared dictionary
and equal passages get equal symbols, but for a few words at either end. In every
window the symbol with the smallest name becomes its anchor. Only windows whose
anchors agree can be equal, and most are settled at once for all windows of an
anchor.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks
from bourse.session import ship_package, work_dir

ROUNDS = 2  # a symbol has at most 4 words
# Words at either end of a passage where the symbols can depend on what is outside it.
EDGE = 2
LONGEST = 1 << ROUNDS
SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], "u8")
    factors[:, 0] = 1
    powers, inverse = np.cumprod(factors, axis=1, dtype="u8")
    return powers, inverse


class Sums:
    """Hashes of any stretch of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(1 << max(12, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, "u8")
        np.cumsum(values * powers[:len(values)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        stretch = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(stretch + (end - start).astype("u8"))


BYTE = mix(np.arange(1, 257, dtype="u8"))
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def word_names(text: bytes) -> np.ndarray:
    """A 64-bit name for each word; words are what ASCII white space leaves."""
    data = np.frombuffer(text, "u1")
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    return Sums(BYTE[data]).hash(edges[::2], edges[1::2])


def recompress(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start (word) and name of each symbol after all rounds."""
    starts = np.arange(len(names))
    for turn in range(ROUNDS):
        left = mix(names + np.uint64(turn)) >> np.uint64(63) == 1
        first = np.flatnonzero(left[:-1] & ~left[1:])
        merged = names.copy()
        merged[first] = mix(names[first] * np.uint64(3) + names[first + 1])
        keep = np.ones(len(names), bool)
        keep[first + 1] = False
        starts, names = starts[keep], merged[keep]
    return starts, names


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Windows by anchor: the first and last window, a hash around the anchor, and one of all their words."""
    if len(words) < window:
        return (np.zeros(0, "i8"),) * 2 + (np.zeros(0, "u8"),) * 2
    starts, names = recompress(words)
    rank = np.full(len(words), np.iinfo("u8").max)
    rank[starts] = names
    reach = window - 2 * EDGE - LONGEST + 2  # places where a symbol depends only on the window
    views = sliding_window_view(rank[EDGE:], reach)[:len(words) - window + 1]
    anchor = np.arange(len(views)) + EDGE + views.argmin(axis=1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(views)) - 1
    at, sums = anchor[first], Sums(words)
    # All windows of an anchor hold the words from EDGE before it to EDGE + LONGEST - 2 after it.
    return first, last, sums.hash(at - EDGE, at + EDGE + LONGEST - 1), sums.hash(first, last + window)


def _parsed(texts: DataFrame, window: int) -> DataFrame:
    def parse(batches):
        for part in text_chunks(batches):
            found = [anchors(word_names(t), window) for t in part["text"].to_pylist()]
            keys = np.repeat(part["key"].to_numpy(), [len(f[0]) for f in found])
            first, last, near, span = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(first.astype("i4")), pa.array(last.astype("i4")),
                 pa.array(near.view("i8")), pa.array(span.view("i8"))], ["key", "first", "last", "near", "span"])

    return texts.mapInArrow(parse, "key long, first int, last int, near long, span long")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """The hash of each window in the ``ranges`` of a text."""
    def hashes(batches):
        for part in text_chunks(batches):
            for key, text, ranges in zip(*(part[c].to_pylist() for c in ("key", "text", "ranges"))):
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
                count = [r["last"] + 1 - r["first"] for r in ranges]
                near = np.repeat(np.array([r["near"] for r in ranges], "i8").view("u8"), count)
                found = Sums(word_names(text)).hash(at, at + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(at.astype("i4")), pa.array(np.repeat([r["lone"] for r in ranges], count)),
                     pa.array(near.view("i8")), pa.array(found.view("i8"))], ["key", "at", "lone", "near", "hash"])

    return texts.mapInArrow(hashes, "key long, at int, lone boolean, near long, hash long")


def remove_repeats(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every word that lies in a repeated window of ``window`` words.

    A window is repeated if its words also start anywhere else, in the same
    document or another; all occurrences go. Windows are judged on the input.
    Returns one row per document: the id, ``n_words``, ``n_removed`` and ``kept``,
    the other words joined by one space. Null texts have no words. Rows with null
    or equal ids are kept apart.

    Anchors are compared by two 64-bit hashes, one of the words around them and
    one of all words of their windows. If both agree, all these windows are
    repeated. If only the first does, as at the ends of a shared passage, the
    windows are compared one by one, for one occurrence of each distinct passage.
    """
    if window < 2 * EDGE + 2 * LONGEST:
        raise ValueError(f"window must be {2 * EDGE + 2 * LONGEST} words at least")
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "repeats")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"),
                        text.cast("binary").alias("text"))

    _parsed(texts.select("key", "text"), window).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    passages = found.groupBy("near", "span").agg(F.count(F.lit(1)).alias("copies"))
    groups = passages.groupBy("near").agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("total"))
    shared = passages.join(groups.filter("total > 1"), "near").drop("total")
    found.join(shared, ["near", "span"]).write.parquet(f"{folder}/shared")
    found = spark.read.parquet(f"{folder}/shared")

    one_each = found.filter("variants > 1").groupBy("near", "span", "copies").agg(
        F.min(F.struct("key", "first", "last")).alias("at"))
    ranges = one_each.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct(
        "at.first", "at.last", "near", (F.col("copies") == 1).alias("lone"))).alias("ranges"))
    # One exchange of the texts serves this join and the last one.
    dealt = texts.repartition("key")
    windows = _windows(dealt.join(ranges, "key").select("key", "text", "ranges"), window)
    repeated = windows.groupBy("near", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    single = windows.filter("lone").join(repeated, ["near", "hash"], "left_semi").select("key", "at", F.col("at").alias("to"))
    removed = (found.filter("copies > 1").select("key", F.col("first").alias("at"), F.col("last").alias("to"))
               .union(single).groupBy("key").agg(F.collect_list(F.struct("at", "to")).alias("removed")))

    def strip(batches):
        for part in text_chunks(batches):
            rows = []
            for text, spans in zip(part["text"].to_pylist(), part["removed"]):
                words = text.split()
                if spans.is_valid:
                    cover = np.zeros(len(words) + 1, "i8")
                    np.add.at(cover, pc.struct_field(spans.values, "at").to_numpy(), 1)
                    np.add.at(cover, pc.struct_field(spans.values, "to").to_numpy() + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, zip(*rows))], ["id", "n_words", "n_removed", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (dealt.join(removed, "key", "left").select("id", "text", "removed")
            .mapInArrow(strip, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column))
