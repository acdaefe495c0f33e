"""Range coding of token ids in blocks, all blocks of a batch side by side.

Each block starts from the same fresh model and can be decoded alone.  The model mixes
three predictions of the next id:

- order 2: the id that last followed the two ids before it,
- order 1: the id that last followed the id before it,
- order 0: how often ids of each bit length have come so far in the block.

How much each of the first two counts depends on how often its recent guesses held.  The
mixed distribution drives a range coder with 16-bit output words.  Coder and decoder take
one step for all blocks at once, so numpy does the work.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 1024
MAX_ID = (1 << 31) - 1
# Probabilities are parts of 2**16; a guess gets at most 7/8, which leaves room for the rest.
TOTAL_BITS = 16
TOTAL = 1 << TOTAL_BITS
MOST = TOTAL * 7 // 8
LEAST = 64
# A guess keeps a part that stays above zero when it is taken from what another guess leaves.
FLOOR = 512
REFRESH = 32
SLOTS_1, SLOTS_2 = 1 << 9, 1 << 10
SURE = 4
LOW = np.uint64(1 << 32)
WORD = np.uint64(16)
MASK = np.uint64(0xFFFF)


class Mix(NamedTuple):
    """What a step expects: two guessed ids (-1: none) and the parts of the range for each and for the rest."""

    guess_2: np.ndarray
    guess_1: np.ndarray
    part_2: np.ndarray
    part_1: np.ndarray
    rest: np.ndarray


class Model:
    """Adaptive state of ``lanes`` blocks for ids of at most ``id_bits`` bits."""

    def __init__(self, lanes: int, id_bits: int):
        self.classes = id_bits + 1
        self.next_1 = np.full(lanes * SLOTS_1, -1, np.int32)
        self.next_2 = np.full(lanes * SLOTS_2, -1, np.int32)
        self.held_1 = np.zeros(lanes * SLOTS_1, np.int8)
        self.held_2 = np.zeros(lanes * SLOTS_2, np.int8)
        self.trust_1 = np.full(lanes * SURE, TOTAL // 4, np.int32)
        self.trust_2 = np.full(lanes * SURE, TOTAL // 3, np.int32)
        self.counts = np.ones((lanes, self.classes), np.int64)
        self.before_1 = np.zeros(lanes, np.int64)
        self.before_2 = np.zeros(lanes, np.int64)
        self.lane = np.arange(lanes, dtype=np.int64)
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        spare = TOTAL - LEAST * self.classes
        sums = np.cumsum(self.counts, axis=1)
        self.ends = np.zeros((len(sums), self.classes + 1), np.int64)
        self.ends[:, 1:] = sums * spare // sums[:, -1:] + LEAST * np.arange(1, self.classes + 1)

    def keep(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks; the others have ended."""
        self.before_1, self.before_2, self.lane = self.before_1[:lanes], self.before_2[:lanes], self.lane[:lanes]
        self.counts, self.ends = self.counts[:lanes], self.ends[:lanes]

    def mix(self) -> Mix:
        """The mixed prediction of each block's next id."""
        self.slot_1 = self.lane * SLOTS_1 + self.before_1 % SLOTS_1
        self.slot_2 = self.lane * SLOTS_2 + (self.before_1 * 31 + self.before_2 * 1009) % SLOTS_2
        guess_1, guess_2 = self.next_1[self.slot_1], self.next_2[self.slot_2]
        self.level_1 = self.lane * SURE + self.held_1[self.slot_1]
        self.level_2 = self.lane * SURE + self.held_2[self.slot_2]
        part_2 = self.trust_2[self.level_2] * (guess_2 >= 0)
        part_1 = ((TOTAL - part_2).astype(np.int64) * self.trust_1[self.level_1] >> TOTAL_BITS) * (guess_1 >= 0)
        agree = guess_1 == guess_2
        part_2 = part_2 + part_1 * agree
        part_1 = part_1 * ~agree
        return Mix(guess_2, guess_1, part_2, part_1, TOTAL - part_2 - part_1)

    def learn(self, ids: np.ndarray, kinds: np.ndarray, mix: Mix) -> None:
        """Take in the ids that came and their bit lengths."""
        for slot, level, guess, following, held, trust in (
            (self.slot_1, self.level_1, mix.guess_1, self.next_1, self.held_1, self.trust_1),
            (self.slot_2, self.level_2, mix.guess_2, self.next_2, self.held_2, self.trust_2),
        ):
            hit = guess == ids
            was = trust[level]
            trust[level] = np.where(guess >= 0, np.maximum(was + ((hit * MOST - was) >> 4), FLOOR), was)
            held[slot] = np.minimum(held[slot] + 1, SURE - 1) * hit
            following[slot] = ids
        self.counts[self.lane, kinds] += 1
        self.before_2, self.before_1 = self.before_1, ids.astype(np.int64)
        self.steps += 1
        if self.steps % REFRESH == 0:
            self._refresh()


def bit_lengths(ids: np.ndarray) -> np.ndarray:
    """Number of bits of each id; 0 for id 0."""
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def _tail_bits(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits below an id's leading one, in two parts of at most 16."""
    below = np.maximum(kinds - 1, 0)
    high = np.maximum(below - 16, 0)
    return high.astype(np.uint64), (below - high).astype(np.uint64)


def encode_blocks(blocks: list[np.ndarray], id_bits: int) -> list[bytes]:
    """Code each block of ids (each below ``2**id_bits``)."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order], np.int64)
    longest = int(lengths[0]) if len(order) else 0
    ids = np.zeros((longest, len(order)), np.int32)
    for lane, i in enumerate(order):
        ids[: lengths[lane], lane] = blocks[i]
    kinds = bit_lengths(ids)
    model, lanes = Model(len(order), id_bits), len(order)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 48, np.uint64)
    out, at = np.zeros((lanes, 3 * longest + 4), np.uint32), np.zeros(lanes, np.int64)

    def shift(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move a word out of each block whose span has become small."""
        small = span < LOW
        out[model.lane, at[: len(low)]] = low >> np.uint64(32)
        at[: len(low)] += small
        low = np.where(small, (low & np.uint64(0xFFFFFFFF)) << WORD, low)
        return low, np.where(small, span << WORD, span)

    ended_low = low.copy()
    for step in range(longest):
        alive = int(np.searchsorted(-lengths, -step, side="left"))
        if alive < len(low):
            ended_low[alive : len(low)] = low[alive:]
            low, span = low[:alive], span[:alive]
            model.keep(alive)
        came, kind = ids[step, :alive], kinds[step, :alive]
        mix = model.mix()
        is_2 = came == mix.guess_2
        is_1 = (came == mix.guess_1) & ~is_2
        ends = model.ends
        begin = mix.part_2 + mix.part_1 + (ends[model.lane, kind] * mix.rest >> TOTAL_BITS)
        end = mix.part_2 + mix.part_1 + (ends[model.lane, kind + 1] * mix.rest >> TOTAL_BITS)
        begin = np.where(is_2, 0, np.where(is_1, mix.part_2, begin))
        end = np.where(is_2, mix.part_2, np.where(is_1, mix.part_2 + mix.part_1, end))
        unit = span >> WORD
        low, span = shift(low + unit * begin.astype(np.uint64), unit * (end - begin).astype(np.uint64))
        told = kind * ~(is_1 | is_2)
        high_bits, low_bits = _tail_bits(told)
        tail = np.where(told > 0, came - (1 << np.maximum(told - 1, 0)), 0).astype(np.uint64)
        if id_bits > 17:
            span = span >> high_bits
            low, span = shift(low + span * (tail >> np.uint64(16)) * (high_bits > 0), span)
        span = span >> low_bits
        low, span = shift(low + span * (tail & MASK) * (told > 0), span)
        model.learn(came, kind, mix)
    ended_low[: len(low)] = low
    everyone = np.arange(lanes)
    for k in (32, 16, 0):
        out[everyone, at] = (ended_low >> np.uint64(k)) & (np.uint64(0xFFFFFFFF) if k == 32 else MASK)
        at += 1
    for column in range(int(at.max(initial=0)) - 1, 0, -1):  # carries go to the words before
        live = column < at
        out[:, column - 1] += (out[:, column] >> 16) * live
    coded: list[bytes] = [b""] * len(order)
    for lane, i in enumerate(order):
        coded[i] = (out[lane, : at[lane]] & 0xFFFF).astype("<u2").tobytes()
    return coded


def decode_blocks(coded: list[bytes], lengths: list[int], id_bits: int) -> list[np.ndarray]:
    """The ids of each block, given how many it has."""
    order = sorted(range(len(coded)), key=lambda i: -lengths[i])
    sizes = np.array([lengths[i] for i in order], np.int64)
    lanes, longest = len(order), int(sizes[0]) if len(order) else 0
    words = np.zeros((lanes, 4 + max((len(c) for c in coded), default=0) // 2), np.uint64)
    for lane, i in enumerate(order):
        words[lane, : len(coded[i]) // 2] = np.frombuffer(coded[i], "<u2")
    code = words[:, 0] << np.uint64(32) | words[:, 1] << WORD | words[:, 2]
    at, span = np.full(lanes, 3, np.int64), np.full(lanes, 1 << 48, np.uint64)
    model, ids = Model(lanes, id_bits), np.zeros((longest, lanes), np.int32)

    def shift(code: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        small = span < LOW
        code = np.where(small, code << WORD | words[model.lane, at[: len(code)]], code)
        at[: len(code)] += small
        return code, np.where(small, span << WORD, span)

    for step in range(longest):
        alive = int(np.searchsorted(-sizes, -step, side="left"))
        if alive < len(code):
            code, span = code[:alive], span[:alive]
            model.keep(alive)
        mix = model.mix()
        unit = span >> WORD
        value = np.minimum(code // unit, TOTAL - 1).astype(np.int64)
        known = mix.part_2 + mix.part_1
        is_2, is_1 = value < mix.part_2, (value >= mix.part_2) & (value < known)
        bounds = model.ends * mix.rest[:, None] >> TOTAL_BITS
        kind = (bounds[:, 1:] <= (value - known)[:, None]).sum(axis=1)
        kind = np.where(is_1 | is_2, 0, kind)
        begin = np.where(is_2, 0, np.where(is_1, mix.part_2, known + bounds[model.lane, kind]))
        end = np.where(is_2, mix.part_2, np.where(is_1, known, known + bounds[model.lane, kind + 1]))
        code, span = shift(code - unit * begin.astype(np.uint64), unit * (end - begin).astype(np.uint64))
        high_bits, low_bits = _tail_bits(kind)
        tail = np.zeros(alive, np.uint64)
        if id_bits > 17:
            span = span >> high_bits
            tail = np.where(high_bits > 0, code // span, 0).astype(np.uint64)
            code, span = shift(code - span * tail, span)
        span = span >> low_bits
        part = np.where(low_bits > 0, code // span, 0).astype(np.uint64)
        code, span = shift(code - span * part, span)
        came = np.where(kind > 0, (1 << np.maximum(kind - 1, 0)) + (tail << low_bits | part).astype(np.int64), 0)
        came = np.where(is_2, mix.guess_2, np.where(is_1, mix.guess_1, came)).astype(np.int32)
        ids[step, :alive] = came
        model.learn(came, bit_lengths(came), mix)
    decoded: list[np.ndarray] = [np.zeros(0, np.int32)] * len(order)
    for lane, i in enumerate(order):
        decoded[i] = ids[: sizes[lane], lane].copy()
    return decoded
