"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks
from bourse.llm.components import smallest_reachable
from bourse.session import ship_package, work_dir

SEED = 42
SEGMENTS = 4  # of 16 bits each
# Fingerprints of one key that a task compares pair by pair; more are linked through shared centres.
CROWD = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of the XXH64 hashes' bits over all shingles of a text.

    A-Z are lower-cased; words are what ASCII white space leaves. A text with
    fewer words than a shingle is one shingle; one without words has 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, spans), repeat(SEED)), "<u8")
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view("u1"), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype="u4")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the 64-bit ``fingerprint`` of every whole text; null texts have none of the words."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def hashed(batches):
        for part in text_chunks(batches):
            texts = pc.fill_null(part["text"], b"").to_pylist()
            found = np.fromiter((fingerprint(t, shingle) for t in texts), "u8", len(texts)).view("i8")
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found)], ["id", "fingerprint"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(hashed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column))


def chain_keys(value: str) -> Column:
    """The keys of which two fingerprints within 3 bits share at least one.

    Put the 4 segments in a ring. If at most 3 bits differ in all, some segment
    starts a chain in which the first l segments differ in at most 3 l / 4 bits,
    for every l: 0, 1, 2 and 3 bits. So the first segment is equal, and of the
    four bytes in the next two segments at least two are equal, one of them in the
    second segment. A key holds the start, the first segment and two such bytes.
    """
    keys = []
    for start in range(SEGMENTS):
        ring = [F.shiftrightunsigned(value, 8 * ((2 * start + i) % 8)).bitwiseAND(F.lit(255)) for i in range(6)]
        first = F.shiftleft(ring[1], 8).bitwiseOR(ring[0])
        for kind, (i, j) in enumerate(((2, 3), (2, 4), (2, 5), (3, 4), (3, 5))):
            rest = F.shiftleft(ring[i], 24).bitwiseOR(F.shiftleft(ring[j], 16))
            keys.append(F.lit((start * 8 + kind) << 32).bitwiseOR(rest).bitwiseOR(first))
    return F.array(*keys)


def within_chain(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Pigeonring check from the segment ``start``, shortest chain first, then the full distance."""
    x, turn = a ^ b, (16 * start).astype("u8")
    x = (x >> turn) | (x << ((np.uint64(64) - turn) & np.uint64(63)))
    keep = np.ones(len(x), bool)
    for length in range(1, SEGMENTS + 1):
        mask = np.uint64((1 << 16 * length) - 1)
        keep[keep] = np.bitwise_count(x[keep] & mask) <= length * max_bits // SEGMENTS
    return keep


def spanning_links(key: np.ndarray, value: np.ndarray, node: np.ndarray, max_bits: int) -> list[tuple]:
    """Links between near values of the same key, sorted by key; no more than join each group together."""
    above = list(range(len(key)))

    def root(i):
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    start, links = key >> 35, []
    at = np.arange(len(key))
    for gap in range(1, len(key)):
        at = at[at + gap < len(key)]
        at = at[key[at] == key[at + gap]]
        if not len(at):
            break
        for i in at[within_chain(value[at], value[at + gap], start[at], max_bits)].tolist():
            a, b = root(i), root(i + gap)
            if a != b:
                above[max(a, b)] = min(a, b)
                links.append((node[i], node[i + gap]))
    return links


def links_by_centre(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all values (``fingerprint``, ``node``) within ``max_bits`` bits, without comparing pairs.

    Two values within 3 bits have a centre that is 1 bit from one of them and at
    most 2 from the other. And whatever is within 2 bits of a centre is within 3 of
    each value next to it. So every value is sent to all centres up to 2 bits away,
    and those that have a value next to them link it to all others they received:
    at most 2081, however many values are alike.
    """
    inner = max_bits // 2
    flips = [bits for count in range(max_bits - inner + 1) for bits in combinations(range(64), count)]
    masks = np.array([sum(1 << b for b in bits) for bits in flips], "u8").view("i8")
    beside = np.array([len(bits) <= inner for bits in flips])
    kind = values.schema["node"].dataType.simpleString()

    def sent(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                centres = part["fingerprint"].to_numpy()[:, None] ^ masks
                nodes = part["node"].take(pa.array(np.repeat(np.arange(part.num_rows), len(masks))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(centres.ravel()), pa.array(np.tile(beside, part.num_rows)), nodes], ["centre", "beside", "node"])

    return (values.select("fingerprint", "node").mapInArrow(sent, f"centre long, beside boolean, node {kind}")
            .groupBy("centre").agg(F.min(F.when(F.col("beside"), F.col("node"))).alias("a"), F.collect_list("node").alias("nodes"))
            .filter("a IS NOT NULL AND size(nodes) > 1")
            .select("a", F.explode("nodes").alias("b")).filter("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` (0 to 3) bits, directly or in steps.

    Returns one row per document: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group. Documents with one
    fingerprint are compared once, so copies cost nothing more. No task holds more
    than about ``crowd`` fingerprints of a key: see ``links_by_centre``. Null and empty
    texts share fingerprint 0 and are linked like any other. A row without an id
    gets the group of its fingerprint but never names one.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be from 0 to 3")
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle, id_column, text_column).select(F.col(id_column).alias("id"), "fingerprint") \
        .write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    distinct = found.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node"))

    def linked(batches):
        held = crowded = None
        for batch in batches:
            if crowded is not None:
                more = int(np.searchsorted(batch["key"].to_numpy(), crowded, "right"))
                yield unlinked(batch.slice(0, more))
                batch = batch.slice(more)
                if not batch.num_rows:
                    continue
            held = batch if held is None else pa.concat_batches([held, batch])
            key = held["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
            if last:
                yield links_of(held.slice(0, last))
                held = held.slice(last)
            crowded = None
            if held.num_rows > crowd:
                yield unlinked(held)
                held, crowded = None, key[-1]
        if held is not None:
            yield links_of(held)

    def unlinked(rows):
        return pa.RecordBatch.from_arrays([rows["node"], pa.nulls(rows.num_rows, rows["node"].type), rows["fingerprint"]],
                                          ["a", "b", "fingerprint"])

    def links_of(rows):
        links = spanning_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view("u8"),
                               rows["node"].to_pylist(), max_bits)
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, rows["node"].type), pa.array(b, rows["node"].type),
                                           pa.nulls(len(a), pa.int64())], ["a", "b", "fingerprint"])

    kind = found.schema["id"].dataType.simpleString()
    (distinct.select(F.explode(chain_keys("fingerprint")).alias("key"), "fingerprint", "node")
     .repartition("key").sortWithinPartitions("key").mapInArrow(linked, f"a {kind}, b {kind}, fingerprint long")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    crowds = links.filter("b IS NULL").select("fingerprint", F.col("a").alias("node")).distinct()
    links = links.filter("b IS NOT NULL").select("a", "b").union(links_by_centre(crowds, max_bits))
    (distinct.join(smallest_reachable(links), "node", "left")
     .select("fingerprint", F.coalesce("root", "node").alias("component_id")).write.parquet(f"{folder}/groups"))
    # Read again, both sides are dealt out for this join alone, which lets Spark split a very common fingerprint.
    groups = spark.read.parquet(f"{folder}/groups")
    return found.join(groups, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component_id")
