"""Token ids of whole texts, encoding each distinct word once per worker process.

Tokenizers that split at white space encode a text as the ids of its words in a row.
A word table keeps the ids of words seen before, so a worker pays for a word only when
it is new.  Ids don't depend on the case of ASCII letters.  The table is a cache: when it is full it starts afresh, and results stay
the same.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendscope.llm.words import ragged, words_of

WORD_TOKENIZER = "word_bpe_49k.json"
# What the vocabulary puts after the last letter of a piece.
WORD_END = "</w>"
# Words of letters that the tokenizers library encodes as one text.
WORDS_TOGETHER = 500
# Words whose ids a worker keeps.
KEPT_WORDS = 300_000
# Punctuation that a tokenizer splits from a preceding letter or digit; an apostrophe may begin a contraction.
ENDINGS = string.punctuation.replace("'", "")


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the word-splitting tokenizer file in ``folder`` (the folder in ``TOKENIZER_DIR`` by default)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for the executors: a vocabulary of a few megabytes that does not grow with the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Ids(NamedTuple):
    """Ids of some texts: those of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


def joined(lists: Sequence[Sequence[int]]) -> Ids:
    """Lists of ids as one array."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    ids = np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum()))
    return Ids(ids, np.concatenate([[0], np.cumsum(lengths)]))


class WordTable:
    """Ids by word; ``encode`` gives the ids of new words."""

    def __init__(self, encode: Callable[[list[str]], Ids], kept: int = KEPT_WORDS):
        self.encode, self.kept = encode, kept
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("Q", [0])

    def _append(self, word: str, ids: Sequence[int]) -> None:
        self.rows[word] = len(self.ends) - 1
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _add(self, words: list[str]) -> None:
        """Encode new words; those that differ in case or ending share the work."""
        rows, ids, ends = self.rows, self.ids, self.ends
        parts = [split_ending(w) for w in words]
        new = [w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in rows]
        found = self.encode(new)
        rows.update(zip(new, range(len(ends) - 1, len(ends) - 1 + len(new)), strict=True))
        ends.frombytes((found.offsets[1:] + len(ids)).astype(np.uint64).tobytes())
        ids.frombytes(found.ids.tobytes())
        for word, (head, tail) in zip(words, parts, strict=True):
            if word not in rows:
                a, b = rows[head], rows[tail]
                if tail:
                    self._append(word, ids[ends[a] : ends[a + 1]] + ids[ends[b] : ends[b + 1]])
                else:
                    rows[word] = a

    def lookup(self, words: list[str]) -> Ids:
        """Ids of each of the distinct ``words``."""
        if len(self.rows) > self.kept:
            self._clear()
        known = self.rows.get
        at = np.array([known(w, -1) for w in words], np.int64)
        missing = np.flatnonzero(at < 0).tolist()
        self._add([words[i] for i in missing])
        at[missing] = [self.rows[words[i]] for i in missing]
        ends = np.array(self.ends, np.int64)
        lengths = ends[at + 1] - ends[at]
        ids = np.array(self.ids, np.uint32)[ragged(ends[at], lengths)]
        return Ids(ids, np.concatenate([[0], np.cumsum(lengths)]))

    def texts(self, texts: pa.Array) -> Ids:
        """Ids of each of the non-null ``texts``."""
        words = words_of(texts)
        table = self.lookup(words.distinct.to_pylist())
        lengths = np.diff(table.offsets)[words.index]
        ids = table.ids[ragged(table.offsets[words.index], lengths)]
        return Ids(ids, np.concatenate([[0], np.cumsum(lengths)])[words.offsets])


def split_ending(word: str) -> tuple[str, str]:
    """A word and the ASCII punctuation at its end, cut only where the tokenizer cuts too; ASCII words in lower case."""
    if word.isalpha():
        return (word.lower() if word.isascii() else word), ""
    head = word.rstrip(ENDINGS)
    if len(head) == len(word) or not head or not head[-1].lower()[-1].isalnum() or "<|" in word:
        return word, ""
    return (head.lower() if head.isascii() else head), word[len(head) :]


class LibraryEncoder:
    """Ids of words by the tokenizers library.

    Words of letters are one piece each, and the last token of a piece is marked in the
    vocabulary.  So many of them are encoded as one text, and the marks tell them apart.
    """

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(1 + max(vocabulary.values()), bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _each(self, words: list[str]) -> Ids:
        return joined([e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def _together(self, words: list[str]) -> Ids:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        # Each word has a piece at least; with more pieces than words, some letter was taken apart.
        if len(ends) != len(words) or ends[-1] != len(ids):
            return self._each(words)
        return Ids(ids, np.concatenate([[0], ends]))

    def __call__(self, words: list[str]) -> Ids:
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.argsort(~letters, kind="stable")
        sorted_words, n = [words[i] for i in order.tolist()], int(letters.sum())
        parts = [self._together(sorted_words[at : min(at + WORDS_TOGETHER, n)]) for at in range(0, n, WORDS_TOGETHER)]
        parts.append(self._each(sorted_words[n:]))
        ids = np.concatenate([p.ids for p in parts])
        lengths = np.concatenate([np.diff(p.offsets) for p in parts])
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[order], sizes[order] = np.cumsum(lengths) - lengths, lengths
        return Ids(ids[ragged(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)]))


_tables: dict[int, WordTable] = {}


def library_table(shared: Broadcast) -> WordTable:
    """This process's word table filled by the tokenizers library."""
    text = shared.value
    key = hash(text)
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(LibraryEncoder(text))
    return _tables[key]
