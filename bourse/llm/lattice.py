"""Probabilities of words as lattices: every way to cut a word into known pieces counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a SentencePiece vocabulary as UTF-8, with their scores.

    A piece that begins a word begins with a space. All 256 single bytes are
    pieces, so every text has a segmentation.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for n in range(model.get_piece_size()):
        piece = model.id_to_piece(n)
        if model.is_byte(n):
            scores.setdefault(bytes([int(piece[3:5], 16)]), 0.0)
        elif not model.is_control(n) and not model.is_unknown(n) and "▁" not in piece[1:]:
            scores[piece.replace("▁", " ").encode()] = model.get_score(n)
    least = min(scores.values(), default=0.0)
    for byte in range(256):
        scores.setdefault(bytes([byte]), least)
    return list(scores), np.array(list(scores.values()))


@dataclass
class Arcs:
    """Pieces found in a list of words, from the node before each to the node behind it.

    A word has a node before, between and behind its bytes. Arcs are in the order
    of the depth of their end, so all words advance together.
    """

    start: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    heads: np.ndarray  # the first arc of each node that arcs end at
    ends: np.ndarray  # those nodes
    steps: list[tuple[int, int, int, int]]  # for each depth, its arcs and its heads
    first: np.ndarray  # the node before each word
    last: np.ndarray  # the node behind it


class Lattice:
    """Finds all pieces in words by walking one tree of their bytes from every position at once."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        stems = {b"": 0}  # beginnings that a longer piece continues; they have a row in the tree
        for piece in pieces:
            for end in range(1, len(piece)):
                stems.setdefault(piece[:end], len(stems))
        nodes = dict(stems)
        for piece in pieces:
            nodes.setdefault(piece, len(nodes))
        self.inner = len(stems)
        self.next = np.zeros((len(stems), 256), "i4")
        self.piece = np.full(len(nodes), -1, "i4")
        for name, node in nodes.items():
            if name:
                self.next[nodes[name[:-1]], name[-1]] = node
        for n, piece in enumerate(pieces):
            self.piece[nodes[piece]] = n

    def __reduce__(self):
        return Lattice, (self.pieces,)

    def arcs(self, words: list[bytes]) -> Arcs:
        """The pieces in each word, which begins with a space unless it continues another."""
        length = np.fromiter(map(len, words), "i8", len(words))
        text = np.frombuffer(b"".join(words) + b" ", "u1")
        word_of = np.repeat(np.arange(len(words)), length)
        at = np.arange(len(text) - 1)
        state = self.next[0, text[at]]
        found, steps = [], 1
        edge = np.repeat(np.cumsum(length), length)  # where the word of each byte ends
        while len(at):
            piece = self.piece[state]
            hit = piece >= 0
            found.append((at[hit], np.full(hit.sum(), steps), piece[hit]))
            on = (state < self.inner) & (at + steps < edge[at])
            at, state = at[on], state[on]
            state = self.next[state, text[at + steps]]
            at, state = at[state > 0], state[state > 0]
            steps += 1
        start, width, piece = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, "i8")] * 3
        last = np.cumsum(length + 1) - 1
        word = word_of[start]
        start = start + word  # every word has a node more than bytes
        end = start + width
        depth = end - (last - length)[word]
        order = np.argsort(depth * (len(text) + len(words)) + end, kind="stable")
        start, end, piece, word, depth = start[order], end[order], piece[order], word[order], depth[order]
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        cuts = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
        head_cuts = np.searchsorted(heads, cuts)
        depths = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), head_cuts[:-1].tolist(), head_cuts[1:].tolist()))
        return Arcs(start, piece, word, heads, end[heads], depths, last - length, last)


def forward(arcs: Arcs, weight: np.ndarray) -> np.ndarray:
    """The log of the summed probability of all ways to each node; ``weight`` is each arc's log probability.

    ``weight`` may have a second axis for several models at once.
    """
    reach = np.full((int(arcs.last[-1]) + 1 if len(arcs.last) else 0, *weight.shape[1:]), -np.inf)
    reach[arcs.first] = 0.0
    for a, b, c, d in arcs.steps:
        reach[arcs.ends[c:d]] = np.logaddexp.reduceat(reach[arcs.start[a:b]] + weight[a:b], arcs.heads[c:d] - a, axis=0)
    return reach


def expected_uses(arcs: Arcs, weight: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How often each arc is used in ``count`` occurrences of each word, over all segmentations."""
    reach = forward(arcs, weight)
    through = np.zeros(len(reach))
    through[arcs.last] = count
    uses = np.zeros(len(weight))
    widths = np.diff(arcs.heads, append=len(weight))
    for a, b, c, d in reversed(arcs.steps):
        end = np.repeat(arcs.ends[c:d], widths[c:d])
        start = arcs.start[a:b]
        uses[a:b] = through[end] * np.exp(reach[start] + weight[a:b] - reach[end])
        through[start] += uses[a:b]  # arcs to one depth of a word all start at different nodes
    return uses


def parts(words: list[bytes], longest: int = 1 << 16, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Words with the space before them, cut where they are very long: (the word of each part, parts), about ``size`` bytes at a time.

    No piece reaches over a cut, so a very long word needs no more memory than a short one.
    """
    number, held, total = [], [], 0
    for n, word in enumerate(words):
        word = b" " + word
        for at in range(0, len(word), longest):
            number.append(n), held.append(word[at:at + longest])
            total += len(held[-1])
            if total > size:
                yield np.array(number), held
                number, held, total = [], [], 0
    if held:
        yield np.array(number), held
