"""Text probabilities against enumerated segmentations and plain counts, on small rows that the tests build."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import language_model
from bourse.llm.lattice import Lattice, expected_uses, forward, parts

PIECES = [b"a", b"b", b" ", b" a", b"ab", b"ba", b" ab", b"aba", b"bbb"]


def segmentations(word):
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            for rest in segmentations(word[len(piece):]):
                yield [piece, *rest]


def test_lattice_sums_over_all_segmentations():
    weight = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES))))
    chance = dict(zip(PIECES, np.exp(weight)))
    words = [b" a", b"b", b" ababba", b" bbbbab", b"abab"]
    arcs = Lattice(PIECES).arcs(words)
    reach = forward(arcs, weight[arcs.piece])
    uses = expected_uses(arcs, weight[arcs.piece], np.array([1.0, 2.0, 3.0, 4.0, 5.0]))
    expected = Counter()
    for n, word in enumerate(words):
        ways = [(math.prod(chance[p] for p in way), way) for way in segmentations(word)]
        total = sum(p for p, _ in ways)
        assert math.exp(reach[arcs.last[n]]) == pytest.approx(total)
        for p, way in ways:
            for piece in way:
                expected[piece] += (n + 1) * p / total
    found = np.bincount(arcs.piece, uses, len(PIECES))
    assert found == pytest.approx([expected[p] for p in PIECES])
    both = forward(arcs, np.column_stack([weight, weight - 1])[arcs.piece])
    assert both[:, 0] == pytest.approx(reach)


def test_very_long_words_are_cut():
    words = [b"a" * 10, b"", b"b" * 3]
    got = [(n.tolist(), held) for n, held in parts(words, longest=4, size=6)]
    assert sum((n for n, _ in got), []) == [0, 0, 0, 1, 2] and b"".join(b"".join(h) for _, h in got) == b" aaaaaaaaaa  bbb"


ODD = [(1000, None, "x"), (1001, "", None), (1002, " \t\n", "x"), (1003, "long" * 3000, "y"), (None, "The cat", "x"), (1, "again again", "x"),
       (1004, "日本語" * 40, None), (1005, "\x00 é É", "z")]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, lang string, row int, score string").repartition(3)


def scores(texts, learns="doc_id % 7 != 2"):
    got = language_model.score_texts(texts, F.expr(learns), os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    return sorted(map(tuple, got.collect()), key=str)


def test_counts_and_base_scores_equal_plain_ones(spark, monkeypatch):
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice(["The", "the", "cat", "sat", "on", f"w{draw.randint(0, 99)}"]) for _ in range(draw.randint(1, 40)))
    rows = [(i, text(), draw.choice(["en", "de", None])) for i in range(200)] + ODD
    got = scores(table(spark, rows))
    tokens = lambda t: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (t or "").split()] + [""]
    train = Counter(w for i, t, _ in rows if i is not None and i % 7 != 2 for w in tokens(t))
    n, v = sum(train.values()), len(train)
    expected = [(i, len(tokens(t)), sum(w in train for w in tokens(t)), n, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in tokens(t)))
                for i, t, _ in rows]
    for a, b in zip(got, sorted(expected, key=str), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4]) and math.isfinite(a[5]) and a[5] < 0
    # Words that aren't sent to every task are joined, with the same result.
    monkeypatch.setattr(language_model, "COMMON", 3)
    for a, b in zip(got, scores(table(spark, rows)), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])


def test_unseen_texts_like_the_training_texts_score_higher(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["tion", "the", "ing", "er"]) for _ in range(draw.randint(1, 3)))
    rows = [(i, " ".join(word() for _ in range(50)), "en") for i in range(0, 700) if i % 7 != 2]
    likely, unlikely = "theertion ingtheing", "eehtnoitr gnieehtgn"
    got = {r[0]: r for r in scores(table(spark, [*rows, (2, likely, None), (9, unlikely, None)]))}
    assert got[2][5] > got[9][5] + 10


def test_probabilities_of_all_words_sum_to_one_at_most():
    pieces = [bytes([b]) for b in b" ab"] + [b" a", b" b", b"ab"]
    weights = np.log(np.array([[0.1, 0.2], [0.2, 0.1], [0.2, 0.2], [0.2, 0.1], [0.2, 0.3], [0.1, 0.1]]))
    model = language_model.Model(Lattice(pieces), weights, np.array([10.0, 0.0]), np.array([0.6, 0.5]), np.array([2.0, 0.0]), np.array([4.0, 1.0]))
    words = [bytes(w) for n in range(1, 13) for w in np.array(np.meshgrid(*[[97, 98]] * n)).reshape(n, -1).T.astype("u1")]
    counts = np.array([[{b"a": 7, b"ab": 3}.get(w, 0), 0] for w in words])
    total = (10 ** model.log10(words, counts)).sum(axis=0) + model.end
    assert (total <= 1 + 1e-9).all() and (total > 0.9).all()


def test_nothing_to_score_or_to_learn_from(spark):
    assert scores(table(spark, ODD).limit(0)) == []
    got = scores(table(spark, ODD), "false")
    assert len(got) == len(ODD) and all(r[2] == 0 and r[3] == 0 and r[4] == 0 and math.isfinite(r[5]) for r in got)
