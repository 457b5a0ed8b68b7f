"""Mixing, sharding, nearest vectors, toxicity and the pipeline on small tables that the tests build."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import mixing, neighbours, sharding, toxicity

DOCS = "doc_id long, text string, source string, slot string, shard string"


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.3, "c": 0.013, "d": 0.187},
    {"a": 0.5, **{f"s{i}": 0.00125 for i in range(400)}},
    {"a": 0.9, "b": 0.0991, "c": 0.0009},
])
def test_sources_stay_within_one_block_of_their_weights(spark, weights):
    slots = 3000
    rows = [(s, i) for s, w in weights.items() for i in range(int(w * slots * 4) + 8)]  # four documents a block
    docs = spark.createDataFrame(rows, "source string, i int").select(
        F.monotonically_increasing_id().alias("doc_id"), "source", F.lit("x" * 24).alias("text"))
    got = mixing.mix_order(docs, weights, block_bytes=100).orderBy("slot", "slot_offset").select("source", "slot", "slot_offset").toPandas()
    assert len(got) == len(rows) and not got.duplicated(["slot", "slot_offset"]).any()
    order = got["source"].to_numpy()[:slots * 4]
    place = np.arange(slots * 4 + 1)
    for source, weight in weights.items():
        served = np.concatenate([[0], np.cumsum(order == source)])
        assert np.abs(served - place * weight).max() < 4


def test_mix_follows_weights_and_keeps_every_document(spark):
    rows = [(i, "x" * 99, "big" if i % 4 else "small", "s", "t") for i in range(4000)] + [(4000, None, None, "s", "t")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_order(docs, {"big": 0.5, "small": 0.49}, block_bytes=1000).orderBy("slot", "slot_offset").collect()
    assert sorted(r.doc_id for r in got) == list(range(4001))
    early = [r.source for r in got[:1500]]
    assert abs(early.count("small") / len(early) - 0.49) < 0.02
    assert mixing.mixed(docs, {"big": 0.5}).columns == docs.columns and mixing.mixed(docs, {"big": 0.5}).count() == 4001
    empty = docs.limit(0)
    assert mixing.mix_order(empty, mixing.smoothed_weights(empty)).count() == 0


def test_weights_lift_small_sources(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "big" if i else "small", "s", "t") for i in range(101)], DOCS)
    weights = mixing.smoothed_weights(docs, power=0.5)
    assert {r.source: r.weight for r in weights.collect()} == pytest.approx({"big": 10 / 11, "small": 1 / 11})


def test_shards_are_stable_and_slots_gapless(spark):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 5), "a", "s", "t") for i in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 24).collect()
    by_shard = {}
    for r in got:
        assert r.grown_shard in (r.shard, 24) and r.size == 8 + len((rows[r.doc_id][1] or "").encode())
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(by_shard) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert 60 < sum(r.grown_shard == 24 for r in got) < 190  # 120 expected
    assert all(80 < len(s) < 175 for s in by_shard.values())


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    # Made-up rows that can't be compared.
    rows += [(3000, None, 1), (3050, [0.0] * 16, 1), (3100, [float("nan")] * 16, 1), (3150, [None] * 16, 1), (3200, [], 1)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"),
                               F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosine))[:5]) & set(got[query]))
    assert len(got) == 60 and all(len(v) == 5 for v in got.values()) and hits >= 0.9 * 300
    assert got[150] == [100, 101, 102, 103, 104]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>, rank int")
    assert [r.vec_id for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] != [] \
        and neighbours.nearest(few, F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0


def test_a_repeated_query_row_is_asked_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.5]), (2, [1.0, 0.5])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, count=3)
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 2), (2, 2), (3, 1)]


def test_blocks_of_equal_vectors_need_little_memory():
    rows, queries = np.ones((4096, 64)), np.ones((256, 64))
    tracemalloc.start()
    asked, found, cosine = neighbours.best_pairs(np.arange(4096), rows, np.zeros((4096, 1), int), np.arange(256), queries,
                                                 np.zeros((256, 1), int), 5)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used < 150e6 and found[:5].tolist() == [1, 2, 3, 4, 5] and found[-5:].tolist() == [0, 1, 2, 3, 4]
    assert np.allclose(cosine, 1) and len(asked) == 5 * 256


def test_one_vector_of_another_length_does_not_set_the_length(spark):
    ids = spark.range(100).withColumnRenamed("id", "vec_id")
    first = ids.orderBy(F.xxhash64("vec_id")).first().vec_id
    # Made-up vectors; the malformed one is the first that a sample by hash draws.
    rows = [(i, [1.0, 2.0] if i == first else [1.0, float(i), 2.0]) for i in range(100)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), count=1)
    assert sorted(r.query_id for r in found.collect()) == [i for i in range(100) if i != first]


def test_machine_learns_pairs_of_terms():
    """Two terms that are harmless alone and toxic together: no sum of weights can tell them apart."""
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{chr(97 + rng.randrange(26))}" for _ in range(10)] + ["fool"] * insult + ["folk"] * group
        rows.append((" ".join(words), int(insult == group)))
    terms = [np.fromiter(toxicity.terms_of(t), "<i4") for t, _ in rows]
    labels = np.array([y for _, y in rows])
    known = np.flatnonzero(np.bincount(np.concatenate(terms), minlength=toxicity.BUCKETS) > 1)
    assert len(known) < 40
    machine = toxicity.fit_calibrated(terms[:1000], labels[:1000])
    right = [(machine.score(t) >= 0.5) == y for t, y in rows[1000:]]
    assert sum(right) > 0.95 * len(right)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{chr(97 + rng.randrange(26))}" for _ in range(40)) + (" Blockhead!" if i % 5 == 0 else "")
             for i in range(600)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "a", "s", "t") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (401, None)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, machine).collect()}
    assert all((got[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)) and got[600] == got[601] < 0.7
    kept = toxicity.reject(docs, machine, 0.7)
    assert kept.columns == docs.columns and kept.count() == 482
    assert 0 < toxicity.train(docs, labels.limit(0)).score("any") < 1


def test_pipeline_packs_clean_documents_once(spark, root_small):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(root_small, "documents.parquet"))
    packed = corpus_pipeline.run(spark, root_small)
    kept = packed.select("doc_id").distinct().count()
    assert 0.7 * docs.count() < kept < docs.count()
    assert packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("t")).filter("n != t").count() == 0


def test_stages_tell_rows_with_one_id_apart(spark):
    import corpus_pipeline
    rng = random.Random(2)
    long, clean, other = (" ".join(f"w{rng.randrange(400)}" for _ in range(60)) for _ in range(3))
    # Made-up rows with repeated and missing ids.
    rows = [(1, long), (1, long), (1, long), (2, long), (2, clean), (None, clean), (None, other), (None, other), (3, clean.upper())]
    docs = spark.createDataFrame([(i, t, "a", "s", "t") for i, t in rows], DOCS)
    texts = lambda found: sorted(((r.doc_id or 0), r.text) for r in found.collect())
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    assert texts(exact) == sorted([(1, long), (2, clean), (0, other), (3, clean.upper())])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert texts(near) == sorted([(1, long), (2, clean), (0, other)])
    assert texts(corpus_pipeline.mix_sources(spark, docs, "")) == texts(docs)
