"""Token counts, packing and token files against the tokenizers themselves."""

import os
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourse.llm import packing, token_counts, token_files
from bourse.llm.words import WordEncoder, read_vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up to hold what word-by-word encoding could get wrong.
TEXTS = ["It's O'Neil's, DON'T a.b", "a²½ ªº µ ×÷ x_y 12345", "<|endoftext|>a b<|startoftext|>c<s>", "É́a à İI ßẞ ΑΣ",
         "\x1c a\x1db", "日本 語　x", " lead", "trail ", "two  spaces   three\n\n line\n", "a▁b▁▁c", "\t", " ", "", None,
         "long " * 5000, "x" * 3000]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, ids string")


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_vocabulary(VOCABULARY), limit=50)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=30), max_size=4))
def test_words_encode_as_whole_texts(encoder, texts):
    assert encoder.encode(texts) == encoder.encode_whole(texts)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\tab.▁é語1") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_counts_equal_the_model(text):
    with open(MODEL, "rb") as f:
        model = f.read()
    counter = token_counts.TokenCounter(model, token_counts.whole_tokens(model), limit=0)
    assert counter.count([text]) == [len(counter.encode(text))]


def test_count_tokens_of_odd_texts(spark):
    import sentencepiece
    encode = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs_of(spark, TEXTS), MODEL).collect()}
    assert got == {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(docs_of(spark, []), MODEL).count() == 0


@given(st.lists(st.integers(1, 100), min_size=1, max_size=40), st.booleans())
def test_windows_hold_all_pieces(lengths, cut):
    pieces = [(i, 0, n) for i, n in enumerate(lengths)]
    windows = packing.fill(pieces, 100, cut)
    assert all(sum(p[2] for p in w) <= 100 for w in windows)
    assert not cut or len(windows) == -(-sum(lengths) // 100)
    found = sorted((doc, start + i) for w in windows for doc, start, n in w for i in range(n))
    assert found == [(i, at) for i, n in enumerate(lengths) for at in range(n)]


def test_differencing_balances():
    lengths = np.random.default_rng(1).integers(1, 500, 300).tolist()
    sums = [sum(lengths[i] for i in s) for s in packing.difference(lengths, 12)]
    assert sum(sums) == sum(lengths) and max(sums) - min(sums) < 20


def test_packed_sequences_hold_every_document_once(spark, encoder):
    got = packing.pack_documents(docs_of(spark, TEXTS), VOCABULARY, capacity=256).collect()
    want = [ids + b"\1\0\0\0" for ids in encoder.encode_whole([t or "" for t in TEXTS])]
    for doc, ids in enumerate(want):
        pieces = sorted((r.start, bytes(r.ids)) for r in got if r.doc_id == doc)
        assert b"".join(p for _, p in pieces) == ids and {r.doc_tokens for r in got if r.doc_id == doc} == {len(ids) // 4}
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert packing.pack_documents(docs_of(spark, []), VOCABULARY).count() == 0


@given(st.lists(st.integers(0, 5000), max_size=300))
def test_boundaries_round_trip(steps):
    numbers = np.cumsum(steps, dtype="i8")
    coded = token_files.Boundaries(token_files.Boundaries.encode(numbers))
    assert coded.all().tolist() == numbers.tolist() == [coded.select(i) for i in range(len(numbers))]


def test_token_files_round_trip(spark, encoder, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 100)
    folder = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs_of(spark, TEXTS).repartition(5), VOCABULARY, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect())
    at = 0
    for row, ids in zip(got, encoder.encode_whole([t or "" for t in TEXTS]), strict=True):
        ids += b"\2\0\0\0"
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids) // 4, ids)
        at += len(ids) // 4


def test_remembered_words_stay_under_a_set_size():
    """Text without spaces makes every paragraph a word of its own."""
    draw = random.Random(6)
    texts = ["".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(400)) for _ in range(300)]
    encoder = WordEncoder(read_vocabulary(VOCABULARY), limit=200_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    counter = token_counts.TokenCounter(model, token_counts.whole_tokens(model), limit=200_000)
    for at in range(0, 300, 20):
        part = texts[at:at + 20]
        assert encoder.encode(part) == encoder.encode_whole(part)
        assert counter.count(part) == [len(ids) for ids in counter.encode(part, num_threads=1)]
        held = sum(sys.getsizeof(k) + sys.getsizeof(v) for known in (encoder.words, encoder.words.parts) for k, v in known.items())
        assert held <= encoder.words.held_bytes < 200_000 + 20 * 10_000
        assert sum(map(sys.getsizeof, set(counter.counts).difference(counter.whole))) <= counter.held_bytes < 200_000 + 20 * 5_000
