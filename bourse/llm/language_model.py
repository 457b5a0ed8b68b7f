"""Log probability of texts: a word is a lattice of subword pieces, and all its segmentations count.

The pieces come from an existing vocabulary, whose scores are the first guess of
their probabilities; these are then fitted to the distinct words of the training
texts. A word that the training texts hold is one more arc in its lattice. Each
group of texts, such as a language, has probabilities of its own, and a text's
probability is summed over the groups, so scoring needs nothing but the text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.chunks import text_chunks, texts_of
from bourse.llm.lattice import Lattice, expected_uses, forward, parts, read_pieces
from bourse.session import ship_package, work_dir

GROUPS = 8  # the largest groups; all others share the last one's probabilities
ROUNDS = 3  # of fitting the pieces
SHARED_USES = 200  # of each group's pieces, spread as in all groups together
COMMON = 1 << 16  # at most so many words make up more than this share of all tokens each; every task holds them
COUNTED_BYTES = 16_000_000  # of text whose words a task counts before it passes the counts on
PRECISION = 1 << 20  # word scores are multiples of its inverse, so they compress well and their sums don't depend on the order
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(LOWER).split()


def key_of(word: bytes) -> bytes:
    """A short name of a word: itself, or a digest if it is long."""
    return word if len(word) <= 32 else b"\0" + hashlib.blake2b(word, digest_size=24).digest()


@dataclass
class Model:
    """What the texts of each group look like; arrays have an entry per group."""

    lattice: Lattice
    pieces: np.ndarray  # log probability of each piece, by group
    words: np.ndarray  # tokens other than ends
    discount: np.ndarray  # taken off every word's count, for words not seen
    types: np.ndarray  # distinct words
    texts: np.ndarray

    @property
    def end(self) -> np.ndarray:
        """Probability that a text ends instead of having one more word."""
        return (self.texts + 0.5) / (self.words + self.texts + 1)

    @property
    def share(self) -> np.ndarray:
        return (self.texts + 0.5) / (self.texts + 0.5).sum()

    def log10(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Each word's log probability in each group; ``counts`` are its occurrences there."""
        spelled = np.zeros(counts.shape)
        for word, texts in parts(words):
            arcs = self.lattice.arcs(texts)
            np.add.at(spelled, word, forward(arcs, self.pieces[arcs.piece])[arcs.last])
        total = np.maximum(self.words, 1)
        unseen = np.where(self.words > 0, self.discount * self.types / total, 1.0)
        seen = np.maximum(counts - self.discount, 0) / total
        with np.errstate(divide="ignore"):
            both = np.logaddexp(np.log(seen), np.log(unseen) + spelled)
        return np.rint((both + np.log1p(-self.end)) / np.log(10) * PRECISION) / PRECISION


def count_words(texts: DataFrame, groups: int) -> DataFrame:
    """``word`` and its ``counts`` by group; the group after the last holds texts that aren't learned from."""
    def counted(batches):
        counts, size = [Counter() for _ in range(groups + 1)], 0
        for batch in text_chunks(batches):
            for group, text in zip(batch["group"].to_pylist(), texts_of(batch)):
                counts[group].update(words_of(text))
                size += len(text)
            if size > COUNTED_BYTES:
                yield from passed_on(counts)
                size = 0
        yield from passed_on(counts)

    def passed_on(counts):
        for group, count in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array(count.keys(), pa.binary()), pa.array([group] * len(count), pa.int32()),
                                              pa.array(count.values(), pa.int64())], ["word", "group", "count"])
            count.clear()

    names = [f"c{n}" for n in range(groups + 1)]
    return (texts.select("group", "text").mapInArrow(counted, "word binary, group int, count long").groupBy("word")
            .agg(*(F.sum(F.when(F.col("group") == n, F.col("count")).otherwise(0)).alias(name) for n, name in enumerate(names)))
            .select("word", F.array(*names).alias("counts")))


def as_counts(batch: pa.RecordBatch, groups: int) -> np.ndarray:
    return batch["counts"].flatten().to_numpy().reshape(-1, groups + 1)[:, :groups]


def fit(words: DataFrame, texts: list[int], vocabulary: str) -> Model:
    """Learn a model from counted words; ``texts`` are the training texts of each group."""
    spark, groups = words.sparkSession, len(texts)
    counts = [F.col("counts")[n] for n in range(groups)]
    totals = words.agg(*(F.coalesce(F.sum(x), F.lit(0)) for c in counts for x in
                         (c, (c > 0).cast("long"), (c == 1).cast("long"), (c == 2).cast("long")))).first()
    total, types, once, twice = np.array(totals, "f8").reshape(groups, 4).T
    discount = np.where(once > 0, np.maximum(once, 1) / np.maximum(once + 2 * twice, 1), 0.5)
    pieces, scores = read_pieces(vocabulary)
    rank = np.empty(len(pieces))
    rank[np.argsort(-scores, kind="stable")] = np.arange(len(pieces))
    overall = (1 / (rank + 2)) / (1 / (rank + 2)).sum()
    lattice = spark.sparkContext.broadcast(Lattice(pieces))
    weights = np.repeat(np.log(overall)[:, None], groups, axis=1)
    for _ in range(ROUNDS):
        sent = spark.sparkContext.broadcast(weights)

        def uses(batches):
            found = np.zeros(len(pieces) * groups)
            for batch in batches:
                # Words not seen yet resemble the distinct words more than the frequent ones, so each counts once.
                at, group = np.nonzero(as_counts(batch, groups))
                word = batch["word"].take(pa.array(at)).to_pylist()
                for number, texts in parts(word):
                    arcs = lattice.value.arcs(texts)
                    place = arcs.piece * groups + group[number[arcs.word]]
                    found += np.bincount(place, expected_uses(arcs, sent.value.ravel()[place], 1.0), len(found))
            place = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[place])], ["place", "uses"])

        # At most one row for each piece and group.
        table = words.mapInArrow(uses, "place long, uses double").groupBy("place").agg(F.sum("uses").alias("uses")).toArrow()
        used = np.zeros(len(pieces) * groups)
        used[table["place"].to_numpy()] = table["uses"].to_numpy()
        used = used.reshape(-1, groups)
        overall = used.sum(axis=1) + overall
        overall /= overall.sum()
        used += SHARED_USES * overall[:, None]
        weights = np.log(used / used.sum(axis=0))
    return Model(lattice.value, weights, total, discount, types, np.array(texts, "f8"))


TEXT_SUMS = "n_words long, n_known long, base double, sums array<double>, keys array<binary>, times array<long>"
WORD_SCORES = "key binary, total long, known long, scores array<double>"


def score_texts(texts: DataFrame, learns: Column, vocabulary: str, group: str | None = "lang",
                id_column: str = "doc_id") -> DataFrame:
    """Score every whole text by a model learned from the rows where ``learns`` holds.

    Tokens are lower-case words between white space, then one end. Returns per row
    its id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability if each token's is its training count plus
    one) and ``score``, the model's log10 probability of the text.

    A null or empty text is one end. Repeated ids are scored row by row, and a
    null ``learns`` is false. Without any row to learn from, words are spelled by
    the vocabulary's own scores. ``group`` names a column whose values have
    probabilities of their own; null is a value like any other. It isn't used in
    scoring.

    Words are counted and scored once each. The most common ones, at most COMMON,
    are sent to every task; a text's other words are joined to their scores, and
    none of them is common enough to load one task.
    """
    spark = texts.sparkSession
    ship_package(spark)
    value = F.coalesce(F.col(group).cast("string"), F.lit("")) if group else F.lit("")
    rows = texts.select(F.col(id_column).alias("id"), "text", F.coalesce(learns, F.lit(False)).alias("learns"), value.alias("value"))
    names = [r.value for r in rows.filter("learns").groupBy("value").count().orderBy(F.desc("count"), "value").limit(GROUPS).collect()] or [""]
    found = F.array_position(F.array(*map(F.lit, names)), F.col("value"))
    rows = rows.withColumn("group", F.when(~F.col("learns"), len(names)).when(found == 0, len(names) - 1).otherwise(found - 1).cast("int"))
    sizes = {r["group"]: r["count"] for r in rows.groupBy("group").count().collect()}

    folder = work_dir(spark, "word-counts")
    count_words(rows, len(names)).write.parquet(folder)
    words = spark.read.parquet(folder)
    model = fit(words, [sizes.get(n, 0) for n in range(len(names))], vocabulary)
    scored = score_words(words, model)

    all_words = scored.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"),
                           F.count_if(F.col("known") > 0).alias("types")).first()
    ends = int(model.texts.sum())
    is_common = F.col("total") * COMMON > all_words.total
    common = scored.filter(is_common).toArrow()
    summed = sum_words(rows, common, len(names))
    rare = (summed.select("row", F.explode(F.arrays_zip("keys", "times")).alias("x")).select("row", "x.keys", "x.times")
            .join(scored.filter(~is_common), F.col("keys") == F.col("key")).groupBy("row")
            .agg(F.sum(F.when(F.col("known") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("times") * F.log10(F.col("known") + 1)).alias("more_base"),
                 *(F.sum(F.col("times") * F.col("scores")[n]).alias(f"more_{n}") for n in range(len(names)))))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    chance = [F.col("sums")[n] + more(f"more_{n}") + F.lit(float(np.log10(model.end[n] * model.share[n]))) for n in range(len(names))]
    likeliest = F.greatest(*chance) if len(chance) > 1 else chance[0]
    tokens = F.col("n_words") + 1
    return summed.join(rare, "row", "left").select(
        F.col("id").alias(id_column), tokens.alias("n_tokens"),
        (F.col("n_known") + more("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(all_words.known + ends).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base") + float(np.log10(ends + 1))
         - tokens * float(np.log10(all_words.known + ends + all_words.types + int(ends > 0) + 1))).alias("base_score"),
        (likeliest + F.log10(sum(F.pow(F.lit(10.0), c - likeliest) for c in chance))).alias("score"))


def score_words(words: DataFrame, model: Model) -> DataFrame:
    """Every word's log10 probability in each group, written to the shared folder."""
    spark, groups = words.sparkSession, len(model.texts)
    sent = spark.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            word, counts = batch["word"].to_pylist(), as_counts(batch, groups)
            scores = sent.value.log10(word, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(key_of, word), pa.binary()), pa.array(batch["counts"].flatten().to_numpy().reshape(len(word), -1).sum(axis=1)),
                 pa.array(counts.sum(axis=1)), lists(scores)], ["key", "total", "known", "scores"])

    folder = work_dir(spark, "word-scores")
    words.mapInArrow(scored, WORD_SCORES).write.parquet(folder)
    return spark.read.schema(WORD_SCORES).parquet(folder)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype="i4") * rows.shape[1], pa.array(rows.ravel()))


def sum_words(rows: DataFrame, common: pa.Table, groups: int) -> DataFrame:
    """Each text's sums over its common words, and its other words, written to the shared folder."""
    spark = rows.sparkSession
    names = [column.split()[0] for column in TEXT_SUMS.split(", ")]
    number = {key: n for n, key in enumerate(common["key"].to_pylist())}
    known = common["known"].to_numpy()
    table = np.column_stack([known > 0, np.log10(known + 1), common["scores"].combine_chunks().flatten().to_numpy().reshape(-1, groups)])
    sent = spark.sparkContext.broadcast((number, np.vstack([table, np.zeros(groups + 2)])))  # other words add zeros

    def summed(batches):
        number, table = sent.value
        for batch in text_chunks(batches):
            sums, n_words, keys, times, ends = np.zeros((batch.num_rows, groups + 2)), [], [], [], [0]
            for n, text in enumerate(texts_of(batch)):
                words = words_of(text)
                if any(len(w) > 32 for w in words):
                    words = [key_of(w) for w in words]
                places = [number.get(w, -1) for w in words]
                sums[n] = table[places].sum(axis=0)
                rare = Counter(w for w, place in zip(words, places) if place < 0)
                n_words.append(len(words)), keys.extend(rare), times.extend(rare.values()), ends.append(len(keys))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], pa.array(n_words, pa.int64()), pa.array(sums[:, 0].astype("i8")), pa.array(sums[:, 1]), lists(sums[:, 2:]),
                 pa.ListArray.from_arrays(ends, pa.array(keys, pa.binary())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                ["row", "id", *names])

    rows = rows.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    schema = f"row long, id {rows.schema['id'].dataType.simpleString()}, {TEXT_SUMS}"
    folder = work_dir(spark, "text-sums")
    rows.mapInArrow(summed, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)
