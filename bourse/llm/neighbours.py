"""Nearest vectors by cosine, searched in a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.session import ship_package, work_dir

SAMPLE_ROWS = 16_384  # the trees are fitted on so many rows at most; all rows are indexed
TREES = 16
LEAF_ROWS = 64  # of the sample
# Leaves that a query visits over all trees: a share of the leaves of one tree, and some more for small trees.
VISITED, AT_LEAST = 0.75, 16
QUERY_BLOCK, ROW_BLOCK = 1024, 4096
PAIRS = 16_384  # compared exactly at a time, since with many equal vectors all pairs of two blocks may tie


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Forest:
    """Balanced trees. Node n of a tree splits at the median along a direction between two random rows' halves."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(math.log2(max(1, len(sample) / leaf_rows))))
        self.leaves = 1 << self.depth
        self.direction = np.zeros((trees, self.leaves - 1, sample.shape[1]))
        self.split = np.zeros((trees, self.leaves - 1))
        for tree in range(trees):
            rows = [np.arange(len(sample))]
            for node in range(self.leaves - 1):
                part = sample[rows[node]]
                if len(part) > 1:
                    a, b = part[rng.choice(len(part), 2, replace=False)]
                    for _ in range(3):
                        near = part @ (a - b) > 0
                        if near.all() or not near.any():
                            break
                        a, b = part[near].mean(axis=0), part[~near].mean(axis=0)
                    self.direction[tree, node] = (a - b) / max(1e-12, np.linalg.norm(a - b))
                place = part @ self.direction[tree, node]
                self.split[tree, node] = np.median(place) if len(part) else 0.0
                above = place > self.split[tree, node]
                rows += [rows[node][~above], rows[node][above]]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        found = np.empty((len(vectors), len(self.split)), "i4")
        for tree, (direction, split) in enumerate(zip(self.direction, self.split)):
            node = np.zeros(len(vectors), "i8")
            for _ in range(self.depth):
                above = np.einsum("ij,ij->i", vectors, direction[node]) > split[node]
                node = 2 * node + 1 + above
            found[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return found

    def visit(self, vectors: np.ndarray, visited: float = VISITED) -> np.ndarray:
        """The leaves to search for each vector, from one queue over all trees.

        The queue holds subtrees by how far the vector is from their side of the
        splits above them; the nearest is opened next, whichever tree it is in.
        """
        count = min(math.ceil(visited * self.leaves) + AT_LEAST, self.split.shape[0] * self.leaves)
        inner = self.leaves - 1
        margin = np.einsum("qd,tnd->qtn", vectors, self.direction, optimize=True) - self.split
        found = np.empty((len(vectors), count), "i4")
        for query, margins in enumerate(margin.tolist()):
            queue = [(0.0, tree, 0) for tree in range(len(self.split))]
            at = 0
            while at < count:
                far, tree, node = heapq.heappop(queue)
                while node < inner:
                    m = margins[tree][node]
                    heapq.heappush(queue, (max(far, abs(m)), tree, 2 * node + 1 + (m <= 0)))
                    node = 2 * node + 1 + (m > 0)
                found[query, at] = node - inner + tree * self.leaves
                at += 1
        return found


def best_pairs(ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, query_ids: np.ndarray,
               queries: np.ndarray, visits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, cosine) of the ``count`` nearest rows of a block among those in leaves that a query visits."""
    rows, wanted = scaled(vectors), scaled(queries)
    near = np.full((len(queries), len(rows)), -np.inf)
    in_leaf, visitors = np.argsort(leaves, axis=None, kind="stable"), np.argsort(visits, axis=None, kind="stable")
    row_leaf, query_leaf = leaves.ravel()[in_leaf], visits.ravel()[visitors]
    for leaf in np.intersect1d(row_leaf, query_leaf).tolist():
        r = in_leaf[slice(*np.searchsorted(row_leaf, [leaf, leaf + 1]))] // leaves.shape[1]
        q = visitors[slice(*np.searchsorted(query_leaf, [leaf, leaf + 1]))] // visits.shape[1]
        near[np.ix_(q, r)] = wanted[q] @ rows[r].T
    near[query_ids[:, None] == ids] = -np.inf
    last = np.partition(near, max(0, len(rows) - count), axis=1)[:, max(0, len(rows) - count)]
    # Products of blocks differ in the last bits; ties are settled by sums that are the same for equal vectors.
    q, r = np.nonzero((near >= last[:, None] - 1e-9) & (near > -np.inf))
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    cosine = np.empty(len(q))
    for part in (slice(at, at + PAIRS) for at in range(0, len(q), PAIRS)):
        cosine[part] = (queries[q[part]] * vectors[r[part]]).sum(axis=1)
    cosine /= length(queries)[q] * length(vectors)[r]
    order = np.lexsort((ids[r], -cosine, q))
    q, r, cosine = q[order], r[order], cosine[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < count]], ids[r[rank < count]], cosine[rank < count]


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows to each query row, by cosine in double precision.

    Every row is indexed by the forest, which is fitted on up to SAMPLE_ROWS rows,
    and candidates are all rows in the leaves a query visits. Queries are taken in
    blocks of about QUERY_BLOCK, each compared with every block of rows in the
    task that reads it, so no vector is shuffled and a very common one loads no
    single task. Returns ``query_id``, ``rank`` (from 1), the id and ``score``;
    ties go to the smaller id. Rows with a null id, a null or zero vector, null or
    non-finite components, or another than the most common number of components
    take no part. A query id that occurs several times is asked once; a candidate
    counts as often as it occurs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    rows = rows.filter(F.size("vector") == size)
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"].to_pylist()
    sample = scaled(np.array(sample).reshape(-1, size))
    forest = spark.sparkContext.broadcast(Forest(sample))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    def visits(batches):
        for batch in batches:
            found = forest.value.visit(scaled(matrix(batch["vector"])))
            leaves = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], leaves], ["id", "vector", "leaves"])

    queries = rows.filter("asks").select("id", "vector").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    folder = work_dir(spark, "query-blocks")
    (queries.mapInArrow(visits, "id long, vector array<double>, leaves array<int>")
     .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
     .agg(F.collect_list(F.struct("id", "vector", "leaves")).alias("queries")).write.parquet(folder))

    def packed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy().tobytes()]), pa.array([matrix(part["vector"]).tobytes()])], ["ids", "vectors"])

    def compared(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                ids = np.frombuffer(batch["ids"][n].as_buffer(), "i8")
                block = np.frombuffer(batch["vectors"][n].as_buffer(), "f8").reshape(-1, size)
                asked = batch["queries"].slice(n, 1).flatten()
                query_ids, wanted, leaves = asked.flatten()
                found = best_pairs(ids, block, forest.value.leaf_of(scaled(block)), query_ids.to_numpy(), matrix(wanted),
                                   leaves.flatten().to_numpy().reshape(len(asked), -1), count)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    pairs = (rows.select("id", "vector").mapInArrow(packed, "ids binary, vectors binary")
             .crossJoin(spark.read.parquet(folder).select("queries"))
             .mapInArrow(compared, "query_id long, id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
