"""Store a tokenised corpus as one long id array with compact document boundaries."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.chunks import text_chunks, texts_of
from bourse.llm.words import encoder_for, read_vocabulary
from bourse.session import ship_package

SEGMENT_TOKENS = 1 << 20
BLOCK = 64  # bytes of the upper bits for each entry of the select directory


class Boundaries:
    """Ascending numbers in Elias-Fano coding, about 2 + log2(largest / count) bits each.

    The lower bits of every number are stored as they are. The upper bits are
    written in unary: number i sets bit (number >> lower bits) + i. ``select``
    finds the i-th set bit through a directory of the set bits before each block.
    """

    HEAD = struct.Struct("<IQB")

    def __init__(self, data: bytes):
        self.count, largest, self.low_bits = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        low_size = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(data, "u1", low_size, at)
        high_size = (self.count + (largest >> self.low_bits)) // 8 + 1
        self.high = np.frombuffer(data, "u1", high_size, at + low_size)
        self.before = np.frombuffer(data, "<u4", -(-high_size // BLOCK), at + low_size + high_size)

    @classmethod
    def encode(cls, numbers: np.ndarray) -> bytes:
        numbers = np.asarray(numbers, "u8")
        count, largest = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (largest // max(1, count)).bit_length() - 1)
        bits = (numbers[:, None] >> np.arange(low_bits, dtype="u8")) & np.uint64(1)
        low = np.packbits(bits.astype("u1"), bitorder="little")
        flags = np.zeros(8 * ((count + (largest >> low_bits)) // 8 + 1), "u1")
        flags[(numbers >> np.uint64(low_bits)).astype("i8") + np.arange(count)] = 1
        high = np.packbits(flags, bitorder="little")
        set_bits = np.add.reduceat(np.bitwise_count(high), np.arange(0, len(high), BLOCK), dtype="u4")
        before = np.cumsum(set_bits, dtype="<u4") - set_bits
        return cls.HEAD.pack(count, largest, low_bits) + low.tobytes() + high.tobytes() + before.astype("<u4").tobytes()

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        flags = np.unpackbits(self.high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        at = 8 * BLOCK * block + int(np.flatnonzero(flags)[i - int(self.before[block])])
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits) // 8 + 1].tobytes(), "little")
        return ((at - i) << self.low_bits) | (part >> first % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number, in order."""
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        lower = bits.reshape(self.count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype="i8"))
        return (upper << self.low_bits) | lower


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document and write the ids, in ascending order of document id, to a new ``folder``.

    The folder is a Parquet table, so that lost tasks are repeated and half-written
    files never count. A row is a segment of whole documents with about a million
    tokens: ``part`` and ``before`` (tokens before it in the part), ``doc_ids``,
    ``n_tokens``, ``ids`` (one array of little-endian unsigned integers, of
    ``id_bytes`` bytes each) and ``ends``, the Elias-Fano coded end of each
    document in that array. Each document ends with ``end_id``; that is all a null
    or empty text has. Documents without an id come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.schema[id_column].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def segments(batches):
        encoder = encoder_for(vocabulary.value)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, tokens, size, id_type = [], [], 0, None

        def row():
            ids = np.frombuffer(b"".join(tokens), "<u4").astype(f"<u{id_bytes}")
            ends = Boundaries.encode(np.cumsum([len(t) // 4 for t in tokens]))
            values = [part, before, doc_ids, size, id_bytes, ids.tobytes(), ends]
            types = [pa.int32(), pa.int64(), pa.list_(id_type), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              ["part", "before", "doc_ids", "n_tokens", "id_bytes", "ids", "ends"])

        for chunk in text_chunks(batches):
            id_type = chunk["id"].type
            for doc, ids in zip(chunk["id"].to_pylist(), encoder.encode(texts_of(chunk))):
                doc_ids.append(doc)
                tokens.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield row()
                    doc_ids, tokens, size, before = [], [], 0, before + size
        if tokens:
            yield row()

    (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, f"part int, before long, doc_ids array<{kind}>, n_tokens long, id_bytes int, "
                           "ids binary, ends binary")
     .write.option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of a folder of token files: the id, ``start`` (tokens before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    stored = spark.read.parquet(folder)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, of which there are as many as tasks that wrote.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier.orderBy("part")), F.lit(0)).alias("before_part"))
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                doc_ids = batch["doc_ids"].slice(n, 1).flatten()
                width, before = batch["id_bytes"][n].as_py(), batch["before"][n].as_py()
                ids = np.frombuffer(batch["ids"][n].as_buffer(), f"<u{width}").astype("<u4")
                ends = Boundaries(batch["ends"][n].as_py()).all()
                starts = np.concatenate([[0], ends[:-1]]).astype("i8")
                data, offsets = pa.py_buffer(ids), pa.py_buffer(np.concatenate([[0], 4 * ends]).astype("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(before + starts), pa.array((ends - starts).astype("i8")),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])],
                    ["id", "start", "n_tokens", "ids"])

    return (stored.join(F.broadcast(parts), "part")
            .select("doc_ids", "id_bytes", "ids", "ends", (F.col("before") + F.col("before_part")).alias("before"))
            .mapInArrow(documents, f"id {kind}, start long, n_tokens long, ids binary")
            .withColumnRenamed("id", id_column))
