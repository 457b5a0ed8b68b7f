"""Exact copies, near copies and repeated passages against brute force on small texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import exact_dedup, repeats, simhash
from bourse.llm.components import smallest_reachable

DOCS = "doc_id long, text string, kept string, fingerprint int"  # two columns that clash with results


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def made_up_words(rng, count, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def test_copies_keep_the_preferred_then_the_smallest(spark):
    texts = ["a b", "ab", "a  b", "c", None, "", " \n"]
    squeezed = F.translate("text", " \n", "")
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs_of(spark, texts), squeezed, F.char_length("text")).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True),
        4: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True)}
    assert got[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_colliding_hashes_do_not_join_texts(spark):
    texts = ["one", "two", "one", "three", "two"]
    got = exact_dedup.exact_duplicates(docs_of(spark, texts), F.col("text"), content_hash=lambda text: F.lit(b"0"))
    assert sorted((r.doc_id, r.keep_id) for r in got.collect()) == [(0, 0), (1, 1), (2, 0), (3, 3), (4, 1)]


@pytest.mark.parametrize("text", [b"", b"One", b"one TWO", b"a b c d a b c d", "É é É".encode()])
def test_fingerprint_is_the_majority_of_hash_bits(text):
    import xxhash
    words = text.lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_values_always_share_a_key(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(4)):
            b ^= 1 << bit
        pairs.append(tuple(int(np.uint64(x).astype("i8")) for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a long, b long")
    assert rows.filter(F.arrays_overlap(simhash.chain_keys("a"), simhash.chain_keys("b"))).count() == len(pairs)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_by_centre_join_exactly_the_near_values(spark, max_bits):
    rng = random.Random(max_bits)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(values) < 60:
        near = rng.choice(values)
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            near ^= 1 << bit
        values.append(near)
    rows = [(int(np.uint64(v).astype("i8")), i) for i, v in enumerate(values)]
    links = simhash.links_by_centre(spark.createDataFrame(rows, "fingerprint long, node long"), max_bits)
    found = [(r.a, r.b) for r in links.collect()]
    assert all((values[a] ^ values[b]).bit_count() <= max_bits for a, b in found)

    def groups(pairs):
        root = list(range(len(values)))
        for a, b in pairs:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
        return root

    near = [(a, b) for a in range(60) for b in range(a) if (values[a] ^ values[b]).bit_count() <= max_bits]
    assert groups(found) == groups(near)


def test_crowded_keys_give_the_same_groups(spark):
    rng = random.Random(8)
    text = made_up_words(rng, 900)
    texts = [" ".join([*text[:at], "changed", *text[at + 1:]]) for at in range(0, 900, 30)] + ["", None, "another"]
    groups = [sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs_of(spark, texts), crowd=c).collect())
              for c in (0, 50_000)]
    assert groups[0] == groups[1] and len({g for _, g in groups[0]}) < len(texts) - 5


def test_near_copies_are_grouped_in_steps(spark):
    rng = random.Random(2)
    long = made_up_words(rng, 900)
    texts = [" ".join(long), " ".join(made_up_words(rng, 900)), None, ""]
    for _ in range(12):
        long = [*long]
        long[rng.randrange(len(long))] = "changed"
        texts.append(" ".join(long))
    texts.append(texts[0])
    got = simhash.near_duplicates(docs_of(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == group and len(set(group.values())) < len(texts) - 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 120)}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_windows_are_removed_and_nothing_else(spark):
    rng = random.Random(1)
    shared = made_up_words(rng, 60)
    texts = [" ".join(made_up_words(rng, 50) + shared[rng.randrange(20):] + made_up_words(rng, rng.randrange(60)))
             for _ in range(12)]
    texts += [texts[0], "a " * 90, "b c " * 17, "b c " * 18, " ".join(shared[:35]), " ".join(shared[:34]), None, "", "é ü \n\v x"]
    words = [[w for w in (t or "").replace("\n", " ").replace("\v", " ").split(" ") if w] for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    for doc, w in enumerate(words):
        covered = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert got[doc].kept == " ".join(x for i, x in enumerate(w) if i not in covered)
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(covered))


def test_empty_tables_give_empty_results(spark):
    none = docs_of(spark, [])
    assert exact_dedup.exact_duplicates(none, F.col("text")).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
