"""Score the toxicity of texts with a factorization machine over hashed terms."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks, texts_of
from bourse.session import ship_package

SAMPLE_ROWS = 8000  # labelled documents that the model is fitted on, at most
BUCKETS = 1 << 20
FACTORS = 4
# A term learns at full speed if it tells the labels apart by many standard errors, alone; others as slowly as this.
# Pairs matter most where single terms say little, so factors slow down less than weights.
SLOWEST_WEIGHT, SLOWEST_FACTOR = 0.02, 0.15
SEEN_BYTES = 100_000_000  # of words whose terms a worker remembers
STEM = 5
WORD = re.compile(r"[^\W\d_]+")


def buckets_of(word: str) -> tuple[int, ...]:
    """The hashed terms of a word: itself and, if it is longer, its first letters."""
    found = crc32(word.encode()) % BUCKETS
    return (found,) if len(word) <= STEM else (found, crc32(b"^" + word[:STEM].encode()) % BUCKETS)


def terms_of(text: str) -> set[int]:
    return {b for word in set(WORD.findall(text.lower())) for b in buckets_of(word)}


class Machine:
    """Log-odds = bias + the terms' weights + the products of the factors of each two terms."""

    def __init__(self, terms: np.ndarray, bias: float, weight: np.ndarray, factors: np.ndarray):
        self.place = {b: i for i, b in enumerate(terms.tolist())}
        self.bias, self.weight, self.factors = bias, weight, factors
        self.seen: dict[str, tuple[int, ...]] = {}
        self.seen_bytes = 0

    def log_odds(self, active: list[int]) -> float:
        factors = self.factors[active]
        pairs = (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weight[active].sum() + pairs)

    def score(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        if self.seen_bytes > SEEN_BYTES:
            self.seen, self.seen_bytes = {}, 0
        for word in words.difference(self.seen):
            self.seen[word] = tuple(self.place[b] for b in buckets_of(word) if b in self.place)
            self.seen_bytes += 4 * len(word) + 200
        return float(probability(self.log_odds(sorted({i for word in words for i in self.seen[word]}))))

    def calibrated(self, steepness: float, shift: float) -> Machine:
        """The machine whose log-odds are ``steepness`` times these, plus ``shift``."""
        return Machine(np.array(list(self.place)), steepness * self.bias + shift, steepness * self.weight, steepness ** 0.5 * self.factors)


def probability(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


class Incidence:
    """Which terms the documents hold, summed over in either direction."""

    def __init__(self, documents: list[np.ndarray], terms: int):
        self.shape = (len(documents), terms)
        size = np.array([len(d) for d in documents], "i8")
        self.term = np.concatenate([*documents, np.zeros(0, "i4")]).astype("i4")
        order = np.argsort(self.term, kind="stable")
        self.document = np.repeat(np.arange(len(documents), dtype="i4"), size)[order]
        self.groups = [self.starts(size), self.starts(np.bincount(self.term, minlength=terms))]

    @staticmethod
    def starts(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled = np.flatnonzero(size)
        return filled, np.cumsum(size[filled]) - size[filled]

    def summed(self, values: np.ndarray, axis: int) -> np.ndarray:
        total, (filled, starts) = np.zeros(self.shape[axis], "f4"), self.groups[axis]
        if len(filled):
            total[filled] = np.add.reduceat(values, starts)
        return total

    def by_document(self, of_terms: np.ndarray) -> np.ndarray:
        return self.summed(of_terms[self.term], 0)

    def by_term(self, of_documents: np.ndarray) -> np.ndarray:
        return self.summed(of_documents[self.document], 1)


def evidence(held: Incidence, labels: np.ndarray) -> np.ndarray:
    """From 0 to 1: how surely each term's share differs between the labels."""
    toxic, clean = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    in_toxic, in_all = held.by_term(labels), held.by_term(np.ones_like(labels))
    error = np.sqrt((in_all + 1) / (toxic + clean) * (1 / toxic + 1 / clean))
    squared = ((in_toxic / toxic - (in_all - in_toxic) / clean) / error) ** 2
    return squared / (squared + 20)


def fit(documents: list[np.ndarray], labels: np.ndarray, steps: int = 120, rate: float = 0.05,
        penalty: float = 1e-4, seed: int = 3) -> Machine:
    """Fit a machine on all terms that two labelled documents hold, by Adam on the penalised log loss."""
    terms = np.flatnonzero(np.bincount(np.concatenate([*documents, np.zeros(0, "i4")]).astype("i4"), minlength=BUCKETS) > 1)
    place = np.full(BUCKETS, -1)
    place[terms] = np.arange(len(terms))
    held = Incidence([found[found >= 0] for found in (place[d] for d in documents)], len(terms))
    labels = labels.astype("f4")
    sure = evidence(held, labels)
    speed, factor_speed = (np.maximum(slowest, sure).astype("f4") for slowest in (SLOWEST_WEIGHT, SLOWEST_FACTOR))
    bias = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    start = np.random.default_rng(seed).normal(0, 0.01, (FACTORS, len(terms)))
    values = [np.array([bias], "f4"), np.zeros(len(terms), "f4"), start.astype("f4")]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        b, w, v = values
        factors = v * factor_speed
        sums = np.array([held.by_document(f) for f in factors])
        odds = b[0] + held.by_document(w * speed - (factors ** 2).sum(axis=0) / 2) + (sums ** 2).sum(axis=0) / 2
        error = ((probability(odds) - labels) / max(1, len(labels))).astype("f4")
        to_terms = held.by_term(error)
        to_factors = np.array([held.by_term(error * s) for s in sums]) - to_terms * factors
        slopes = [error.sum(keepdims=True), to_terms * speed + penalty * w, to_factors * factor_speed + penalty * v]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Machine(terms, float(values[0][0]), values[1] * speed, (values[2] * factor_speed).T)


def calibration(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Steepness and shift that turn log-odds of documents not learned from into true ones; near (1, 0) if there are few."""
    toxic = labels.sum()
    wanted = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    line, usual, weight = np.array([1.0, 0.0]), np.array([1.0, 0.0]), np.array([1.0, 0.1])
    x = np.column_stack([odds, np.ones(len(odds))])
    for _ in range(50):
        p = probability(x @ line)
        slope = x.T @ (p - wanted) + weight * (line - usual)
        line = line - np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(weight), slope), -1, 1)
    return max(0.1, float(line[0])), float(line[1])


def fit_calibrated(documents: list[np.ndarray], labels: np.ndarray) -> Machine:
    """A machine fitted on all documents; each half is scored by one fitted on the other half to calibrate it."""
    half, odds = np.arange(len(labels)) % 2, np.zeros(len(labels))
    for side in (0, 1):
        other = fit([d for d, h in zip(documents, half) if h != side], labels[half != side])
        for n in np.flatnonzero(half == side):
            odds[n] = other.log_odds([other.place[t] for t in documents[n].tolist() if t in other.place])
    return fit(documents, labels).calibrated(*calibration(odds, labels))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fit a machine on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Rows with a null label or id, and labels of no document, are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id")

    def hashed(batches):
        for part in text_chunks(batches):
            terms = [np.fromiter(terms_of(t), "<i4").tobytes() for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(terms, pa.binary())], ["id", "label", "terms"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = rows.mapInArrow(hashed, f"id {kind}, label int, terms binary").toArrow().sort_by("id")
    return fit_calibrated([np.frombuffer(t.as_buffer(), "<i4") for t in found["terms"]], found["label"].to_numpy())


def score(docs: DataFrame, machine: Machine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the toxicity ``score`` (0 to 1) of every whole text.

    Null texts count as empty. Rows with equal or null ids are scored row by row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)

    def scored(batches):
        for part in text_chunks(batches):
            values = [shared.value.score(t) for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(values, pa.float64())], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column))


def reject(docs: DataFrame, machine: Machine, limit: float, text_column: str = "text") -> DataFrame:
    """The documents that score below ``limit``, with all their columns; null texts count as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)
    place = docs.columns.index(text_column)

    def kept(batches):
        for batch in batches:
            texts = batch.column(place)
            yield batch.filter(pa.array([shared.value.score(t.as_py() or "") < limit for t in texts],
                                        pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
