"""Hard negatives: rows of another label that are nearly as close to an anchor as its own label's best.

Scores are exact integer inner products of whole tiles of anchors and candidates,
multiplied by Strassen's method.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.session import ship_package, work_dir

ANCHORS, TILE = 8192, 4096  # anchors in one pass over all rows; candidates in a tile
ANCHOR_TILE = 256
LEAF = 32  # matrices with a side up to this are multiplied directly
NONE = np.iinfo("i8").min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of half their size instead of eight.

    Odd sides are padded with zeros. Sums may wrap around on the way; the result
    is right whenever it fits 64 bits.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((rows, columns), "i8")
    product[:r, :c], product[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    product[r:, :c], product[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return product


class Heaps:
    """The ``count`` best (score, id) of each of many queues; ties go to the smaller id."""

    def __init__(self, queues: int, count: int):
        self.scores, self.ids = np.full((queues, count), NONE), np.zeros((queues, count), "i8")

    def merge(self, queues: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add candidates, one row per queue; the score NONE marks an empty place."""
        count = self.scores.shape[1]
        scores, ids = np.hstack([self.scores[queues], scores]), np.hstack([self.ids[queues], ids])
        best = np.lexsort((ids, -(scores + (scores == NONE))), axis=1)[:, :count]
        self.scores[queues], self.ids[queues] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(queue, id, score) of every place in use."""
        queue, place = np.nonzero(self.scores != NONE)
        return queue, self.ids[queue, place], self.scores[queue, place]


def first_from(order: np.ndarray, scores: np.ndarray, start: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` entries from ``start`` on of each row, best first: places and scores, NONE beyond the end."""
    at = start[:, None] + np.arange(count)
    inside = at < order.shape[1]
    at = np.where(inside, at, 0)
    places = np.take_along_axis(order, at, 1)
    return places, np.where(inside, np.take_along_axis(scores, places, 1), NONE)


def integer_rows(rows: DataFrame, vector: Column) -> DataFrame:
    """Rows with their scaled components as integers; see ``mine`` for those that take no part."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: 256 * x)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 28))
    length = F.aggregate("scaled", F.lit(0.0), lambda a, x: a + (F.abs(x) + 1) * (F.abs(x) + 1))
    rows = (rows.withColumn("scaled", scaled).filter(F.coalesce(usable, F.lit(False)) & F.col("label").isNotNull())
            .filter(length < 2.0 ** 56))
    return rows.withColumn("vector", F.transform("scaled", lambda x: F.floor(x))).drop("scaled")


def mine(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 5,
         floor_percent: int = 80, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the best rows of other labels just below.

    Components become floor(256 x), and a score is the integer inner product with
    the anchor. An anchor's positives are its first ``positives`` other rows of
    the same label. A positive's negatives are the first ``negatives`` rows of
    other labels that score at most as much as the positive and at least
    ``floor_percent`` of it. Higher scores come first, ties by smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without any negative has
    no row.

    Rows with a null id, label or vector, with null or non-finite components, with
    another than the most common number of components, or with components so
    large (a length of about a million) that scores could pass 64 bits take no
    part. Rows that share an id are the same row to an anchor of that id, and
    candidates of their own to any other; each anchor row has its own results.

    Every anchor is compared with every row: ANCHORS at a time are sent to the
    tasks, which read the stored rows tile by tile and return only their best.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), label.cast("string").alias("label"),
                          F.col(vector_column).alias("given"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = integer_rows(rows.filter(F.col("id").isNotNull()), F.col("given")).drop("given")
    folder = work_dir(spark, "integer-vectors")
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.filter(F.size("vector") == size)
    found = None
    for anchors in anchor_blocks(rows, size):
        part = mine_block(rows.select("id", "label", "vector"), anchors, size, positives, negatives, floor_percent)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return found


Anchors = tuple[np.ndarray, np.ndarray, dict[str, int], np.ndarray]  # ids, label numbers, the number of each label, vectors


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def anchor_blocks(rows: DataFrame, size: int) -> Iterator[Anchors]:
    """All anchors, at most ANCHORS at a time."""
    block = []
    for row in rows.filter("asks").select("id", "label", "vector").toLocalIterator():
        block.append(row)
        if len(block) == ANCHORS:
            yield as_anchors(block, size)
            block = []
    if block:
        yield as_anchors(block, size)


def as_anchors(rows: list[Row], size: int) -> Anchors:
    numbers: dict[str, int] = {}
    labels = [numbers.setdefault(r.label, len(numbers)) for r in rows]
    return np.array([r.id for r in rows]), np.array(labels), numbers, np.array([r.vector for r in rows], "i8").reshape(-1, size)


def tiles(batches, anchors: Anchors, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchors, candidate ids, scores, whether labels agree) of every tile; candidates in the order of their ids."""
    ids, labels, numbers, vectors = anchors
    for batch in batches:
        for start in range(0, batch.num_rows, TILE):
            part = batch.slice(start, TILE)
            part_ids = part["id"].to_numpy()
            order = np.argsort(part_ids, kind="stable")
            part_ids, part_labels = part_ids[order], np.array([numbers.get(x, -1) for x in part["label"].to_pylist()])[order]
            columns = np.ascontiguousarray(as_matrix(part["vector"], size)[order].T)
            for at in range(0, len(ids), ANCHOR_TILE):
                some = slice(at, at + ANCHOR_TILE)
                yield some, part_ids, strassen(vectors[some], columns), labels[some, None] == part_labels


def mine_block(rows: DataFrame, anchors: Anchors, size: int, positives: int, negatives: int, floor_percent: int) -> DataFrame:
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(anchors)

    def best_rows(queue: str, found: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy(queue).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    def batch_of(heaps: Heaps) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in heaps.filled()], ["queue", "id", "score"])

    def same_label(batches):
        heaps = Heaps(len(sent.value[0]), positives)
        for some, ids, scores, same in tiles(batches, sent.value, size):
            scores = np.where(same & (sent.value[0][some, None] != ids), scores, NONE)
            order = np.argsort(-(scores + (scores == NONE)), axis=1, kind="stable")
            places, best = first_from(order, scores, np.zeros(len(scores), "i8"), positives)
            heaps.merge(some, best, ids[places])
        yield batch_of(heaps)

    found = best_rows("queue", rows.mapInArrow(same_label, "queue long, id long, score long"), positives).toArrow()
    queue, ids, scores, rank = (found[c].to_numpy() for c in ("queue", "id", "score", "rank"))
    # One window for each anchor and positive; those of missing positives stay empty.
    top = np.full((len(anchors[0]), positives), NONE)
    top[queue, rank - 1] = scores
    windows = spark.sparkContext.broadcast(top)

    def other_labels(batches):
        top = windows.value
        heaps = [Heaps(len(top), negatives) for _ in range(positives)]
        for some, ids, scores, same in tiles(batches, sent.value, size):
            scores = np.where(same | (sent.value[0][some, None] == ids), NONE, scores)
            order = np.argsort(-(scores + (scores == NONE)), axis=1, kind="stable")
            falling = np.take_along_axis(scores, order, 1)
            for n, heap in enumerate(heaps):
                bound = top[some, n]
                start = np.array([len(f) - np.searchsorted(f[::-1], b, "right") for f, b in zip(falling, bound)], "i8")
                places, best = first_from(order, scores, start, negatives)
                low = np.where(bound == NONE, 0, bound)[:, None]
                inside = (bound[:, None] != NONE) & (best != NONE) & (100 * np.maximum(best, -2 ** 56) >= floor_percent * low)
                heap.merge(some, np.where(inside, best, NONE), ids[places])
        for n, heap in enumerate(heaps):
            queue, ids, scores = heap.filled()
            yield pa.RecordBatch.from_arrays([pa.array(queue * positives + n), pa.array(ids), pa.array(scores)], ["queue", "id", "score"])

    pairs = spark.createDataFrame(pa.table({
        "queue": queue * positives + rank - 1, "anchor_id": anchors[0][queue], "positive_id": ids, "positive_score": scores}))
    return (best_rows("queue", rows.mapInArrow(other_labels, "queue long, id long, score long"), negatives)
            .join(F.broadcast(pairs), "queue")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
