"""Ranked search, hard negatives and text probabilities against plain versions on small tables that the tests build."""

import math
import random
import re

import numpy as np
import pytest

from bourse.llm import hard_negatives, ranked_search


def plain_search(docs, items, count):
    """Every score of every document, straight from the formula."""
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                          for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    held = [(d, t) for d, t in held if t]
    n, words = len(held), sum(len(t) for _, t in held)
    found = []
    for item, text in items:
        scores = {}
        for at, (_, have) in enumerate(held):
            for term in set(terms(text)) & set(have):
                df = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                tf, m = have.count(term), 10 + 90 * len(have) * n // words
                scores[at] = scores.get(at, 0) + weight * (10 ** 9 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, held[at][0] is None, held[at][0] or 0) for at, s in scores.items() if s > 0)[:count]
        found += [(item, rank, None if null else doc, -s) for rank, (s, null, doc) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("first_read, segment", [(256, 16_000_000), (1, 300)])
def test_search_equals_scoring_every_document(spark, monkeypatch, first_read, segment):
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
    draw = random.Random(3)
    words = ["The", "the", "É", "é", "x1", "ab", "cd", "ef-gh", "it's", "日本"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.randint(1, 30))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " .,- "), (203, "ab " * 5000), (None, "ab cd"), (5, docs[5][1])] + [(300 + i, "ab cd ef") for i in range(30)]
    items = [(i, text(4)) for i in range(8)] + [(8, None), (9, "absent"), (3, "ab"), (10, "AB ab cd"), (None, "x1")]
    got = ranked_search.search(spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string").repartition(3),
                               spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), count=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, 7)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_queries_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    docs = spark.createDataFrame([(i, f"w{i} all") for i in range(9)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i}") for i in range(9)], "item_id long, text string")
    got = ranked_search.search(docs, items).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in got) == [(i, 1, i) for i in range(9)]


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (65, 33, 99), (129, 67, 71)])
def test_strassen_product_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2 ** 27, 2 ** 27, shape[:2]), draw.integers(-2 ** 27, 2 ** 27, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_mining(rows, anchors):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if v and len(v) == 4 and label is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    found = []
    for anchor, label, vector in usable:
        if anchor % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in usable if i != anchor)
        for positive, i, _ in [s for s in scored if s[2]][:5]:
            window = [(n, s) for s, n, same in scored if not same and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            found += [(anchor, i, rank, n, -positive, -s) for rank, (n, s) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile, anchors", [(4096, 8192), (16, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, tile, anchors):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 4)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.0, 0.5, 0.51, 1.0, 2.0]) for _ in range(4)], draw.randint(0, 3)) for i in range(300)]
    rows += [(300 + i, [1.0, 1.0, 1.0, 1.0], i % 2) for i in range(40)]  # ties
    rows += [(400, None, 1), (410, [1.0, None, 1.0, 1.0], 1), (420, [1.0, math.nan, 1.0, 1.0], 1), (430, [math.inf] * 4, 1),
             (440, [1.0] * 4, None), (450, [1.0] * 3, 1), (460, [0.0] * 4, 1), (470, [1e30] * 4, 1), (480, [9.0] * 4, 7), (301, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, "s") for r in rows], "vec_id long, embedding array<double>, label int, rank string").repartition(3)
    got = hard_negatives.mine(table, table["vec_id"] % 10 == 0, table["label"])
    expected = plain_mining(rows, 10)
    assert expected and sorted(map(tuple, got.collect())) == expected
    assert hard_negatives.mine(table.limit(0), table["vec_id"] % 10 == 0, table["label"]).count() == 0
