"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

# Python's split() also cuts at these, which are not white space to a tokenizer.
OTHER_SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = re.compile(r"[^ \t\n\r\f\v]+")


def drops_spaces(tokenizer) -> bool:
    """Whether white space only separates words, so that each can be encoded alone."""
    special = tokenizer.get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content] for t in special):
        return False
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    pairs = (("the", "end"), ("it", "'s"), ("1", "2"), ("é", "́a"), ("a.", ".b"), ("<", "|"))
    return all(ids(f"{gap}{a}{gap}{b}{gap}") == ids(a) + ids(b)
               for a, b in pairs for gap in (" ", "\n", "  ", "\t \r\n", " ", " "))


# Characters that every step of the tokenizer treats alike in all Unicode versions;
# "<", with which special tokens begin, is not among them.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+").fullmatch


def plain_split(vocabulary: str) -> Callable[[str], list[str]] | None:
    """How the tokenizer cuts a lower-case PLAIN word into the parts that it merges.

    None if it prepares words in any other way than by lower-casing and one split
    pattern before its byte-level merges.
    """
    import regex

    spec = json.loads(vocabulary)
    changes = (spec["normalizer"] or {}).get("normalizers", ())
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", ())
    if ([s["type"] for s in changes] != ["NFC", "Replace", "Lowercase"] or changes[1]["pattern"] != {"Regex": r"\s+"}
            or [s["type"] for s in steps] != ["Split", "ByteLevel"] or "Regex" not in steps[0]["pattern"]
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
            or steps[1]["add_prefix_space"] or steps[1]["use_regex"]):
        return None
    return regex.compile(steps[0]["pattern"]["Regex"]).findall


class WordIds(dict):
    """The ids of each word, as little-endian unsigned 32-bit integers, found when it is first asked for."""

    def __init__(self, tokenizer, vocabulary: str):
        from tokenizers import pre_tokenizers

        super().__init__()
        self.tokenizer, self.merge, self.split = tokenizer, tokenizer.model.tokenize, plain_split(vocabulary)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        if not all("<" in t.content for t in tokenizer.get_added_tokens_decoder().values()):
            self.split = None
        self.parts: dict[str, bytes] = {}
        self.held_bytes = 0

    def forget(self) -> None:
        self.clear()
        self.parts.clear()
        self.held_bytes = 0

    def keep(self, known: dict[str, bytes], word: str, ids: bytes) -> bytes:
        known[word] = ids
        self.held_bytes += 8 * len(word) + len(ids) + 200
        return ids

    def __missing__(self, word: str) -> bytes:
        if self.split and PLAIN(word):
            lower = word.lower()
            if lower.isalpha():
                ids = self.parts.get(lower) or self.part(lower)
            else:
                ids = b"".join([self.parts.get(p) or self.part(p) for p in self.split(lower)])
        else:
            ids = as_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return self.keep(self, word, ids)

    def part(self, part: str) -> bytes:
        return self.keep(self.parts, part, as_ids([t.id for t in self.merge(part.translate(self.letters))]))


def as_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, exactly as the tokenizer does.

    ``vocabulary`` is the content of a tokenizer JSON file. If white space only
    separates words, the ids of each word are remembered, in about ``limit`` bytes;
    otherwise every text is encoded whole.
    """

    def __init__(self, vocabulary: str, limit: int = 200_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.words = WordIds(self.tokenizer, vocabulary) if drops_spaces(self.tokenizer) else None

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [as_ids(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.words is None:
            return self.encode_whole(texts)
        if self.words.held_bytes > self.limit:
            self.words.forget()
        ids = self.words.__getitem__
        return [b"".join(map(ids, WORDS.findall(t) if any(c in t for c in OTHER_SEPARATORS) else t.split()))
                for t in texts]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_for(vocabulary: str) -> WordEncoder:
    """One encoder per vocabulary in a worker process, kept from task to task."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
