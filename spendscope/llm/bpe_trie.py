"""Byte-pair encoding of words over a trie that shares their prefixes.

In byte-pair encoding the last token of a prefix is settled once the last tokens of the
shorter prefixes are: it is the longest token at the prefix's end that may follow the last
token of what stands before it.  Two tokens may follow each other if no merge across
their seam would have come first.  So the words are put into a trie, and one walk gives
each prefix its last token, however many words begin with it.  A word's ids follow by
going back from its last token.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Sequence

import regex

from spendscope.llm.word_ids import WORD_END
# Words in one trie.
TRIE_WORDS = 20_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabularies of byte-level tokenizers."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TrieEncoder:
    """Encodes as a tokenizers file of a byte-level, lower-casing, word-splitting BPE says."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("this tokenizer file needs a lower-casing BPE with word ends and no decoder")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocabulary.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = dict(enumerate(byte_letters()))
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: rank for rank, pair in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in reversed(pairs)}
        self.reach = self._reach()
        self.edges: tuple[dict, dict] = {}, {}
        self.follows: dict[tuple[str, str], bool] = {}

    def _reach(self) -> dict[str, int]:
        """The letters in the longest token by its last three letters (and word end)."""
        reach: dict[str, int] = {}
        for token in self.vocabulary:
            body = token.removesuffix(WORD_END)
            key = body[-3:] + token[len(body) :]
            reach[key] = max(reach.get(key, 0), len(body))
        return reach

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at a token's left (0) or right (1) edge while it is merged, each with the rank that ends it."""
        if token not in self.edges[side]:
            chain, until, at = [(token, math.inf)], math.inf, token
            while at in self.halves:
                until = self.rank[self.halves[at]]
                at = self.halves[at][side]
                chain.append((at, until))
            self.edges[side][token] = chain[::-1]
        return self.edges[side][token]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their letters are encoded together."""
        if (known := self.follows.get((left, right))) is not None:
            return known
        ends, starts, i, j, apart = self._edge(left, 1), self._edge(right, 0), 0, 0, True
        while apart:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            merge = self.rank.get((a, b))
            apart = merge is None or merge >= a_until or merge > b_until
            if a_until == b_until == math.inf:
                break
            i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
        if len(self.follows) > 1_000_000:
            self.follows.clear()
        self.follows[left, right] = apart
        return apart

    def _last(self, prefix: str, tokens: list[str], end: str = "") -> str:
        """The last token of a prefix, given those of the shorter ones."""
        size, vocabulary = len(prefix), self.vocabulary
        for start in range(max(0, size - self.reach.get(prefix[-3:] + end, 2)), size):
            token = prefix[start:] + end
            if token in vocabulary and (start == 0 or self.may_follow(tokens[start], token)):
                return token
        raise ValueError(f"the vocabulary lacks a letter of {prefix!r}")

    def encode_pieces(self, pieces: Sequence[str]) -> dict[str, list[int]]:
        """Ids of distinct non-empty pieces, which consist of byte letters."""
        root: dict = {}
        for piece in pieces:
            node = root
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = None
        found: dict[str, list[int]] = {}
        tokens = [""] * (1 + max(map(len, pieces), default=0))
        todo = [(letter, child) for letter, child in root.items()]
        while todo:
            prefix, node = todo.pop()
            if "" in node:
                token = self._last(prefix, tokens, WORD_END)
                ids, at = [self.vocabulary[token]], len(prefix) + len(WORD_END) - len(token)
                while at:
                    ids.append(self.vocabulary[tokens[at]])
                    at -= len(tokens[at])
                found[prefix] = ids[::-1]
            if len(node) > ("" in node):
                tokens[len(prefix)] = self._last(prefix, tokens)
                todo += [(prefix + letter, child) for letter, child in node.items() if letter]
        return found

    def split(self, word: str) -> list[str]:
        """Normalise a word without special tokens and split it into pieces of byte letters."""
        if word.isascii() and word.isprintable():
            word = word.lower()
            return [word] if word.isalpha() else self.pieces.findall(word)
        word = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        return [p.encode().decode("latin-1").translate(self.letters) for p in self.pieces.findall(word)]

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Ids of each word, whose text may hold anything."""
        parts = [self.cut_special.split(w) if "<|" in w else [w] for w in words]
        split = [[s if s in self.special else self.split(s) for s in part if s] for part in parts]
        distinct = sorted({p for part in split for s in part if isinstance(s, list) for p in s})
        ids: dict[str, list[int]] = {}
        for at in range(0, len(distinct), TRIE_WORDS):
            ids |= self.encode_pieces(distinct[at : at + TRIE_WORDS])
        return [[i for s in part for i in ([self.special[s]] if isinstance(s, str) else [i for p in s for i in ids[p]])] for part in split]
