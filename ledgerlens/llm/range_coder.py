"""Lossless coding of token ids by adaptive prediction and a range coder.

Ids are coded in blocks that start from nothing and carry a checksum, so each
can be read alone. Three predictions are mixed for every id: the id that last
followed the two ids before it, the one that last followed the id before it,
and the frequencies of ids so far. How far each is trusted follows from how
often it was right in the same situation. Likely ids take a small part of a bit,
surprising ones up to some twenty.

All blocks of a call advance together, one id of each at a time, so that numpy
does the arithmetic. It is done in whole numbers, alike on every machine.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK = 4096
#: Ids are below this.
MAX_IDS = 1 << 16

_CONTEXTS = 10          # bits: contexts of each kind that a block tells apart
_SHARES = 1 << 13       # parts that the predictions and the frequencies divide among them
_LEAST_SHARE = 256      # what the frequencies keep in any case
_SLOTS = 1 << 13        # parts of the frequencies' share that groups of ids divide among them
_TOTAL = 26             # bits of shares times slots
_LEAST_SIZE = 1 << 30   # the range is widened by 32 bits when it gets below this
_RENEW = 1024           # ids between two updates of shares and frequencies, which are more frequent at first

# Groups of ids that share a frequency: pairs among the first, which are the most frequent, then wider ones.
_BITS = np.repeat([1, 4, 8], [256, 224, 240])
_START = np.concatenate([[0], (1 << _BITS).cumsum()])[:-1]
_GROUP = np.repeat(np.arange(len(_BITS)), 1 << _BITS)


class _Mix:
    """Predictions for the next id of each block, and what they learn from it."""

    def __init__(self, blocks: int, known: int, inverse: bool):
        self.blocks, self.inverse = np.arange(blocks), inverse
        self.n_groups = int(_GROUP[known - 1]) + 1
        self.tables = np.zeros((2, blocks << _CONTEXTS), np.int32)  # 4 * id + how often in a row it was right, up to 3
        self.first_context, self.first_group = self.blocks << _CONTEXTS, self.blocks * self.n_groups
        self.first_case, self.first_slot = self.blocks * 32, self.blocks * _SLOTS
        # What happened in each case so far: the guess by two ids was right, that by one was, neither. It starts with an opinion.
        two, one = np.divmod(np.arange(32) >> 1, 4)
        self.outcomes = np.tile(np.stack([1 + 2 * two, 1 + one, 8 - two - one], 1), (blocks, 1, 1))
        self.counts = np.tile((512 << _BITS[:self.n_groups]) // (_START[:self.n_groups] + 256) + 1, (blocks, 1)).astype(np.int32)
        self.before = self.last = np.zeros(blocks, np.int64)
        self.groups, self.cases = np.zeros((_RENEW, blocks), np.int16), np.zeros((_RENEW, blocks), np.int8)  # since the last renewal
        self.step = self.new = 0
        self._renew()

    def _renew(self) -> None:
        """Takes the ids since the last time into the shares and frequencies."""
        n, blocks = self.n_groups, len(self.blocks)
        self.outcomes += np.bincount((self.cases[:self.new] + 3 * self.first_case).ravel(), minlength=96 * blocks).reshape(-1, 32, 3)
        self.counts += 8 * np.bincount((self.groups[:self.new] + self.first_group).ravel(), minlength=n * blocks).reshape(-1, n)
        self.new = 0
        guessed = self.outcomes[:, :, :2] * (_SHARES - _LEAST_SHARE - 2) // self.outcomes.sum(2, keepdims=True) + 1
        self.shares = (guessed[:, :, 0] << 16 | guessed[:, :, 1]).ravel()
        sums = self.counts.cumsum(1)
        ends = np.arange(1, n + 1) + sums * (_SLOTS - n) // sums[:, -1:]
        widths = np.diff(ends, axis=1, prepend=0)
        self.slots = (ends - widths << 16 | widths).ravel().astype(np.int32)
        if self.inverse:
            self.group_at = np.repeat(np.tile(np.arange(n, dtype=np.int16), blocks), widths.ravel())

    def predict(self) -> None:
        """Sets the guesses by one and by two ids, and the shares of both and of the frequencies."""
        mask = (1 << _CONTEXTS) - 1
        hashed = self.last * 40_503
        self.at_one = (hashed >> 5 & mask) + self.first_context
        self.at_two = (hashed + self.before * 30_011 >> 4 & mask) + self.first_context
        self.one, self.two = self.tables[0][self.at_one], self.tables[1][self.at_two]
        self.guess_one, self.guess_two = self.one >> 2, self.two >> 2
        self.case = (self.two & 3) * 8 + (self.one & 3) * 2 + (self.guess_one == self.guess_two)
        shares = self.shares[self.first_case + self.case]
        self.by_two, self.by_one = shares >> 16, shares & 0xFFFF
        self.guessed = self.by_two + self.by_one
        self.rest = _SHARES - self.guessed

    def learn(self, ids: np.ndarray, group: np.ndarray, right_one: np.ndarray, right_two: np.ndarray) -> None:
        self.groups[self.new] = group
        self.cases[self.new] = self.case * 3 + 2 - right_one - 2 * right_two
        fresh = ids << 2
        self.tables[0][self.at_one] = fresh + (self.guess_one == ids) * np.minimum((self.one & 3) + 1, 3)
        self.tables[1][self.at_two] = fresh + right_two * np.minimum((self.two & 3) + 1, 3)
        self.before, self.last = self.last, ids
        self.step += 1
        self.new += 1
        if self.new == _RENEW or self.step in (64, 256, 1024):
            self._renew()


def encode(ids: np.ndarray, block: int = BLOCK) -> list[bytes]:
    """The blocks of an array of ids below ``MAX_IDS``, ``block`` ids each, the last maybe fewer."""
    if not len(ids):
        return []
    blocks, steps, known = -(-len(ids) // block), min(block, len(ids)), int(ids.max()) + 1
    padded = np.zeros(blocks * steps, np.uint16)
    padded[:len(ids)] = ids
    by_step = np.ascontiguousarray(padded.reshape(blocks, steps).T)
    model = _Mix(blocks, known, False)
    low, size = np.zeros(blocks, np.int64), np.full(blocks, (1 << 62) - 1)
    words, used = np.zeros((steps + 2, blocks), np.int64), np.zeros(blocks, np.int64)
    for now in by_step:
        now = now.astype(np.int64)
        model.predict()
        right_two = model.guess_two == now
        right_one = (model.guess_one == now) & ~right_two
        group = _GROUP[now]
        slots = model.slots[model.first_group + group]
        width = model.rest * (slots & 0xFFFF) >> _BITS[group]
        start = (model.guessed << 13) + model.rest * (slots >> 16) + (now - _START[group]) * width
        start = np.where(right_two, 0, np.where(right_one, model.by_two << 13, start))
        width = np.where(right_two, model.by_two << 13, np.where(right_one, model.by_one << 13, width))
        unit = size >> _TOTAL
        low += unit * start
        size = unit * width
        full = np.flatnonzero(size < _LEAST_SIZE)
        top = low[full]
        words[used[full], full] = top >> 30  # 32 bits and, above them, a carry into the word before
        low[full] = (top & (1 << 30) - 1) << 32
        size[full] <<= 32
        used[full] += 1
        model.learn(now, group, right_one, right_two)
    words[used, model.blocks] = low + (1 << 30) - 1 >> 30
    out = []
    for i, n in enumerate(used + 1):
        w = words[:n, i]
        plain, carries = (w & 0xFFFFFFFF).astype(">u4").tobytes(), (w >> 32).astype(">u4").tobytes()
        code = (int.from_bytes(plain) + (int.from_bytes(carries) << 32)).to_bytes(4 * int(n)).rstrip(b"\0")
        part = ids[i * steps:(i + 1) * steps].astype("<u4")
        out.append(np.array([len(part), steps, known, crc32(part.tobytes())], "<u4").tobytes() + code)
    return out


def decode(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each block, in any choice and order of blocks; raises ValueError if one is damaged."""
    out: list = [None] * len(blocks)
    heads = [tuple(np.frombuffer(b[:16], "<u4").tolist()) for b in blocks]
    for kind in {h[1:3] for h in heads}:
        chosen = [i for i, h in enumerate(heads) if h[1:3] == kind]
        for i, ids in zip(chosen, _decoded([blocks[i][16:] for i in chosen], *kind)):
            out[i] = ids[:heads[i][0]].astype("<u4")
            if crc32(out[i].tobytes()) != heads[i][3]:
                raise ValueError("a block of token ids is damaged")
    return out


def _decoded(codes: list[bytes], steps: int, known: int) -> np.ndarray:
    blocks, length = len(codes), max(map(len, codes)) // 4 + 5
    words = np.frombuffer(b"".join(c.ljust(4 * length, b"\0") for c in codes), ">u4").astype(np.int64).reshape(blocks, length)
    code = words[:, 0] << 30 | words[:, 1] >> 2
    later = ((words[:, 1:-1] & 3) << 30 | words[:, 2:] >> 2).ravel()
    at, last = np.arange(blocks) * (length - 2), np.arange(1, blocks + 1) * (length - 2) - 1
    size = np.full(blocks, (1 << 62) - 1)
    model, out = _Mix(blocks, known, True), np.empty((steps, blocks), np.uint16)
    for step in range(steps):
        model.predict()
        unit = size >> _TOTAL
        place = np.minimum(code // unit, (1 << _TOTAL) - 1)
        share = place >> 13
        right_two = share < model.by_two
        right_one = (share < model.guessed) ^ right_two
        guessed = right_one | right_two
        beyond = np.where(guessed, 0, place - (model.guessed << 13))
        group = model.group_at[model.first_slot + beyond // model.rest]
        slots = model.slots[model.first_group + group]
        width = model.rest * (slots & 0xFFFF) >> _BITS[group]
        nth = (beyond - model.rest * (slots >> 16)) // width
        start = (model.guessed << 13) + model.rest * (slots >> 16) + nth * width
        start = np.where(right_two, 0, np.where(right_one, model.by_two << 13, start))
        width = np.where(right_two, model.by_two << 13, np.where(right_one, model.by_one << 13, width))
        ids = np.where(right_two, model.guess_two, np.where(right_one, model.guess_one, _START[group] + nth))
        code -= unit * start
        size = unit * width
        full = np.flatnonzero(size < _LEAST_SIZE)
        code[full] = code[full] << 32 | later[np.minimum(at[full], last[full])]
        size[full] <<= 32
        at[full] += 1
        out[step] = ids
        model.learn(ids, _GROUP[ids], right_one, right_two)
    return out.T
