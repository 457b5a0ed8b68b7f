"""Pack documents into training sequences of equal length."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks, texts_of
from bourse.llm.words import encoder_for, read_vocabulary
from bourse.session import ship_package

# Windows that are balanced together; a task holds the tokens of about that many.
GROUP_WINDOWS = 64

Piece = tuple[int, int, int]  # document (its index in the group), start in it, length


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` sets with near-equal sums, by Karmarkar and Karp's differencing.

    Each item starts as a partition of its own, with one full set and empty ones.
    The two partitions with the largest spread are merged again and again, the
    largest set of one with the smallest of the other, so that their imbalances
    cancel.
    """
    empty = [(0, ())] * (windows - 1)
    heap = [(-n, i, [(n, (i,)), *empty]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    for number in range(len(lengths), 2 * len(lengths) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = sorted(((x + y, s + t) for (x, s), (y, t) in zip(a, reversed(b))), reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], number, merged))
    return [sorted(items) for _, items in heap[0][2]] if heap else [[] for _ in range(windows)]


def fill(pieces: list[Piece], capacity: int, cut: bool = True) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold all pieces; no piece may be longer.

    The pieces are balanced over as few windows as their sum needs. If a window is
    then over capacity, its surplus is cut off and moved to windows with room;
    without ``cut``, one more window is opened and all is balanced anew.
    """
    lengths = [length for _, _, length in pieces]
    count = -(-sum(lengths) // capacity)
    sets = difference(lengths, count)
    while not cut and max(sum(lengths[i] for i in s) for s in sets) > capacity:
        count += 1
        sets = difference(lengths, count)
    windows = [[pieces[i] for i in s] for s in sets if s]
    windows += [[] for _ in range(count - len(windows))]
    surplus: list[Piece] = []
    for window in windows:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            moved = min(over, length)
            if moved < length:
                window.append((doc, start, length - moved))
            surplus.append((doc, start + length - moved, moved))
            over -= moved
    for window in windows:
        room = capacity - sum(p[2] for p in window)
        while room and surplus:
            doc, start, length = surplus.pop()
            moved = min(room, length)
            window.append((doc, start, moved))
            if moved < length:
                surplus.append((doc, start + moved, length - moved))
            room -= moved
    return [w for w in windows if w]


def windows_of(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Windows for documents of any length: whole windows from the long ones, the rests balanced together."""
    full, rests = [], []
    for i, length in enumerate(lengths):
        rest = length % capacity
        full += [[(i, start, capacity)] for start in range(0, length - rest, capacity)]
        if rest:
            rests.append((i, length - rest, rest))
    return full + (fill(rests, capacity) if rests else [])


def take(docs: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``tokens`` of a list of (id, start, ids, tokens of the document), and what follows them."""
    for n, (doc, start, ids, total) in enumerate(docs):
        if len(ids) > 4 * tokens:
            head = [(doc, start, ids[:4 * tokens], total)] if tokens else []
            return docs[:n] + head, [(doc, start + tokens, ids[4 * tokens:], total), *docs[n + 1:]]
        tokens -= len(ids) // 4
    return docs, []


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all documents and pack their tokens into sequences of at most ``capacity``.

    Documents are packed with their neighbours in the input, in the tasks that
    read them, so the order of a mix carries over and nothing is shuffled. Groups
    are cut at whole sequences: only the last ones of a task can have padding.
    Returns one row per piece of a document: the id, ``start`` and ``length`` in
    the document's tokens, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each document
    ends with ``end_id``; that is all a null or empty text has. Rows with equal or
    null ids are packed separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.schema[id_column].dataType.simpleString()
    end = end_id.to_bytes(4, "little")
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        encoder = encoder_for(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        size = 0

        def packed(group):
            nonlocal sequence
            rows = []
            for window in windows_of([len(ids) // 4 for _, _, ids, _ in group], capacity):
                offset = 0
                for i, at, length in window:
                    doc, start, ids, total = group[i]
                    rows.append((doc, start + at, length, ids[4 * at:4 * (at + length)], total, sequence, offset))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(zip(*rows), types)], names)

        types = None
        for part in text_chunks(batches):
            types = types or [part["id"].type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, ids in zip(part["id"].to_pylist(), encoder.encode(texts_of(part))):
                waiting.append((doc, 0, ids + end, len(ids) // 4 + 1))
                size += len(ids) // 4 + 1
                if size >= GROUP_WINDOWS * capacity:
                    group, waiting = take(waiting, size - size % capacity)
                    size %= capacity
                    yield packed(group)
        if waiting:
            yield packed(waiting)

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long").withColumnRenamed("id", id_column))
