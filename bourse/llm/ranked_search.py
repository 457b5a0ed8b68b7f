"""Ranked lexical search by the NRA method: postings are only read in order of their impact.

Each segment of documents holds its own postings. A search reads the postings of
its terms from the highest impact down and keeps, for every document seen, the
lowest and highest score it may still have. It stops as soon as the best
documents, their order and their exact scores are certain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.chunks import text_chunks
from bourse.session import ship_package, work_dir

SEGMENT_BYTES = 16_000_000  # of text
QUERY_BYTES = 4_000_000  # of query text answered in one pass over the segments
FIRST_READ = 256  # postings of each term; every further read goes four times as deep

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z become a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

SEGMENT = "ids array<long>, lengths array<long>, terms array<int>, held array<int>, places array<int>, times array<int>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def query_blocks(queries: DataFrame, id_column: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The distinct terms of each query, in blocks of at most about QUERY_BYTES of text."""
    block, size = [], 0
    for query in queries.select(id_column, "text").toLocalIterator():
        terms = list(dict.fromkeys(terms_of(query[1])))
        block.append((query[0], terms))
        size += sum(map(len, terms)) + 64
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def segment_of(ids: pa.Array, texts: list[str], numbers: dict[bytes, int]) -> pa.RecordBatch:
    """One row: the documents in the order of their ids, and the postings of the numbered terms, term by term."""
    order = pc.sort_indices(ids)
    lengths, counts = [], []
    for at in order.to_pylist():
        words = terms_of(texts[at])
        lengths.append(len(words))
        found = Counter(map(numbers.get, words))
        found.pop(None, None)
        counts.append(found)
    place = np.repeat(np.arange(len(counts), dtype="i4"), [len(c) for c in counts])
    term = np.fromiter((t for c in counts for t in c), "i4", len(place))
    times = np.fromiter((n for c in counts for n in c.values()), "i4", len(place))
    by_term = np.argsort(term, kind="stable")
    terms, held = np.unique(term, return_counts=True)
    columns = [ids.take(order).cast(pa.int64()), lengths, terms, held, place[by_term], times[by_term]]
    types = [f.type for f in SEGMENT_SCHEMA]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(c)], pa.array(c, t.value_type)) for c, t in zip(columns, types)], schema=SEGMENT_SCHEMA)


SEGMENT_SCHEMA = pa.schema([(c.split()[0], pa.list_(pa.int64() if "long" in c else pa.int32())) for c in SEGMENT.split(", ")])


class Segment:
    """Postings of one segment, each term's from the highest impact down."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, documents: int, words: int):
        self.ids = row["ids"]
        length_part = np.array([10 + 90 * n * documents // words for n in row["lengths"].tolist()], "i8")
        term = np.repeat(row["terms"], row["held"])
        times = row["times"].astype("i8")
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length_part[row["places"]]))
        order = np.lexsort((-impact, term))
        self.place, self.impact = row["places"][order], impact[order]
        ends = np.cumsum(row["held"]).tolist()
        self.postings = dict(zip(row["terms"].tolist(), zip([0, *ends], ends)))

    def best(self, terms: list[int], count: int, least: int) -> list[tuple[int, int]]:
        """(score, place) of the ``count`` best documents, highest first, ties by place.

        Those that are certain to score below ``least`` may be missing.
        """
        lists = [self.postings[t] for t in terms if t in self.postings]
        low = np.zeros(len(self.ids), "i8")
        read, depth = 0, FIRST_READ
        while True:
            # A document may still gain the next unread impact of every term that it wasn't seen with.
            gain, ahead = np.zeros(len(self.ids), "i8"), 0
            for start, end in lists:
                new = slice(min(start + read, end), min(start + depth, end))
                low[self.place[new]] += self.impact[new]
                if start + depth < end:
                    ahead += self.impact[start + depth]
                    gain[self.place[start:start + depth]] -= self.impact[start + depth]
            gain += ahead
            bar = max(least, 1, np.partition(low, -count)[-count] if len(low) >= count else 0)
            rivals = np.flatnonzero(low + gain >= bar)
            if not gain[rivals].any():
                best = rivals[np.argsort(-low[rivals], kind="stable")][:count]
                return list(zip(low[best].tolist(), best.tolist()))
            read, depth = depth, 4 * depth


def search(documents: DataFrame, queries: DataFrame, count: int = 10, id_column: str = "doc_id",
           query_id: str = "item_id") -> DataFrame:
    """The ``count`` best documents for each query's text: the query's id, ``rank`` from 1, the document's id, ``score``.

    A term that ``df`` of N documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    It adds its weight times 10^9 tf div (1000 tf + 8 m) to a document that holds
    it ``tf`` times, where m is 10 + 90 times the document's length over the mean
    length. N and the mean count documents with at least one term. All but the
    logarithm is integer arithmetic, so scores don't depend on the order of sums.

    Only documents scoring above 0 are returned, equal scores by ascending id,
    null ids last. A null or empty text has no terms, as a document and as a
    query. Repeated rows count as documents, or queries, of their own. Queries
    are answered in blocks, so any number of them will do; each block reads all
    texts once and keeps the postings of its terms in the shared folder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    types = {query_id: queries.schema[query_id].dataType.simpleString(), id_column: documents.schema[id_column].dataType.simpleString()}
    found = None
    for block in query_blocks(queries, query_id):
        answers = search_block(documents.select(F.col(id_column).cast("long").alias("id"), "text"), block, count)
        names = spark.createDataFrame([Row(query=n, name=name) for n, (name, _) in enumerate(block)], f"query int, name {types[query_id]}")
        part = answers.join(F.broadcast(names), "query").select(
            F.col("name").alias(query_id), "rank", F.col("id").cast(types[id_column]).alias(id_column), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"{query_id} {types[query_id]}, rank int, {id_column} {types[id_column]}, score long")
    return found


def search_block(documents: DataFrame, block: list[tuple[object, list[bytes]]], count: int) -> DataFrame:
    spark = documents.sparkSession
    numbers: dict[bytes, int] = {}
    asked = [[numbers.setdefault(t, len(numbers)) for t in terms] for _, terms in block]
    known = spark.sparkContext.broadcast(numbers)

    def segments(batches):
        for batch in text_chunks(batches, size=SEGMENT_BYTES):
            yield segment_of(batch["id"], pc.fill_null(batch["text"], "").to_pylist(), known.value)

    folder = work_dir(spark, "postings")
    documents.mapInArrow(segments, SEGMENT).write.parquet(folder)
    stored = spark.read.schema(SEGMENT).parquet(folder)
    total = stored.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("documents"),
                          F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("words")) \
                  .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    holders = (stored.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).groupBy("x.terms")
               .agg(F.sum("x.held").alias("held")).toArrow())  # one row per term of the block
    weights = np.zeros(len(numbers), "i8")
    for term, held in zip(*(c.to_pylist() for c in holders.columns)):
        weights[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * held + 1)))
    plan = spark.sparkContext.broadcast((asked, weights, total.documents or 0, total.words or 0))

    def answers(batches):
        asked, weights, n, words = plan.value
        scores = [[] for _ in asked]  # the best so far in this task, which later segments have to reach
        for batch in batches:
            for at in range(batch.num_rows):
                row = {f: c[at].values.to_numpy(zero_copy_only=False) for f, c in zip(batch.schema.names, batch.columns) if f != "ids"}
                row["ids"] = batch["ids"][at].values
                if not len(row["terms"]):
                    continue
                segment = Segment(row, weights, n, words)
                result = []
                for query, terms in enumerate(asked):
                    kept = scores[query]
                    best = segment.best(terms, count, kept[-1] if len(kept) == count else 0)
                    scores[query] = sorted(kept + [s for s, _ in best], reverse=True)[:count]
                    result += [(query, place, score) for score, place in best]
                query, place, score = (np.array(c, "i8") for c in zip(*result)) if result else [np.zeros(0, "i8")] * 3
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), segment.ids.take(pa.array(place)), pa.array(score)],
                                                 ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (stored.mapInArrow(answers, "query int, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count))
