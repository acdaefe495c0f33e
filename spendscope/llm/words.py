"""Whole texts as Arrow arrays of words, for operators that work word by word in batches.

Words are runs of characters other than space and the control characters tab to
carriage return.  Texts repeat their words, so most work is done once for each
distinct word of a batch and gathered by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 3 << 20


class Words(NamedTuple):
    """The words of some texts: ``distinct[index[offsets[i]:offsets[i + 1]]]`` are those of text ``i``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with at most ``max_bytes`` each, or one text; null texts become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to


def by_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """``work`` applied slice by slice, as one array of type ``kind``."""
    parts = []
    for part in slices(texts):
        parts.append(work(part).cast(kind))
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def once(function: Callable) -> Callable:
    """An Arrow function that Spark runs once for each row, even where a filter and a projection both use its result."""
    return function.asNondeterministic()


def word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of non-null ``texts`` in order, and where each text's words begin (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(texts)
    raw = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(raw[0], raw[-1] - raw[0]) if len(lists) else pa.array([], pa.string())
    filled = pc.greater(pc.binary_length(flat), 0)
    seen = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return flat.filter(filled), seen[raw - raw[0]]


def words_of(texts: pa.Array) -> Words:
    """The words of non-null ``texts`` as indices into their distinct words."""
    flat, offsets = word_lists(texts)
    coded = flat.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i], starts[i] + 1, ...`` of ``lengths[i]`` items each, one after the other."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows) from each offset to the next; empty ranges give zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]
