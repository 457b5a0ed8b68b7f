"""Count the tokens of texts under a SentencePiece model without encoding most of their words."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks, texts_of
from bourse.session import ship_package

SPACE = "▁"  # what the model writes for a space
NORMAL, USER_DEFINED = 1, 4  # kinds of pieces in the model file
# A run of spaces with the word after it, or a line feed with the word after it.
SEGMENT = re.compile(r" +[^ \n]*|\n[^ \n]*")


def _length(encode: Callable, segments: list[str]) -> list[int]:
    """Tokens of each segment inside a text.

    The encoder puts a space before every text. That is the first space of a
    segment; before a line feed it is a token of its own that isn't counted.
    """
    found = encode([s[1:] if s[0] == " " else s for s in segments], num_threads=1)
    return [len(ids) - (s[0] == "\n") for s, ids in zip(segments, found)]


def whole_tokens(model: bytes) -> list[str] | None:
    """Segments that are proven to be one token each; None if segments can't be counted alone.

    Merging never crosses a segment if no piece of the vocabulary holds a space
    after another character or a line feed, and if the model changes no
    characters first. Then each vocabulary string is encoded alone: those that
    stay one token need no merging in any text.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    norm, pieces = spec.normalizer_spec, spec.pieces
    if (norm.name != "identity" or norm.precompiled_charsmap or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix or not norm.escape_whitespaces or not spec.trainer_spec.byte_fallback
            or spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
            or spec.trainer_spec.treat_whitespace_as_suffix
            or any(p.type == USER_DEFINED or "\n" in p.piece or SPACE in p.piece.lstrip(SPACE) for p in pieces)
            or not any(p.piece == SPACE for p in pieces)):
        return None
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    words = [p.piece.replace(SPACE, " ") for p in pieces if p.type == NORMAL and p.piece[0] == SPACE and p.piece != SPACE]
    return [" ", *(w for w, n in zip(words, _length(encode, words)) if n == 1)]


class TokenCounter:
    """Counts tokens of texts; remembers the counts of merged segments in about ``limit`` bytes."""

    def __init__(self, model: bytes, whole: list[str] | None, limit: int = 200_000_000):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.whole, self.limit = whole, limit
        self.counts = dict.fromkeys(whole or (), 1)
        self.held_bytes = 0

    def count(self, texts: list[str]) -> list[int]:
        if self.whole is None:
            return [len(ids) for ids in self.encode(texts, num_threads=1)]
        segments = [SEGMENT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        distinct = set().union(*segments)
        unseen = list(distinct.difference(self.counts))
        if self.held_bytes > self.limit:
            self.counts, self.held_bytes = dict.fromkeys(self.whole, 1), 0
            unseen = list(distinct.difference(self.counts))
        if unseen:
            self.counts.update(zip(unseen, _length(self.encode, unseen)))
            self.held_bytes += sum(8 * len(s) + 200 for s in unseen)
        return [sum(map(self.counts.__getitem__, s)) for s in segments]


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text.

    Counts equal those of the SentencePiece model at ``model_path`` (read by the
    driver), without begin and end tokens. Null texts count as empty; both have
    no tokens. Rows with equal or null ids stay separate rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((model, whole_tokens(model)))

    def count(batches):
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(*shared.value)
        for part in text_chunks(batches):
            counts = _COUNTERS[key].count(texts_of(part))
            yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column))
