"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII blanks (space, tab to
carriage return). Every word gets a 64-bit rolling hash, so that n-grams of
any length are sums over neighbouring words and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The same words as the numpy code finds, for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts are worked on in slices of about so many bytes; one longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_INVERSE = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base):
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return of(_BYTE_BASE), of(_BYTE_INVERSE)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES + 1 if n <= SLICE_BYTES else 1 << (n + 1).bit_length())


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks keys that occur at least twice. Only keys whose top bits meet another's are sorted."""
    bits = max(10, len(keys).bit_length() + 2)
    slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
    at = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    out = np.zeros(len(keys), bool)
    if len(at):
        order = at[np.argsort(keys[at], kind="stable")]
        same = keys[order[1:]] == keys[order[:-1]]
        out[order[1:][same]] = True
        out[order[:-1][same]] = True
    return out


def later(keys: np.ndarray) -> np.ndarray:
    """Marks every occurrence of a key but its first."""
    at = np.flatnonzero(repeated(keys))
    out = np.zeros(len(keys), bool)
    if len(at):
        order = at[np.argsort(keys[at], kind="stable")]
        out[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return out


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + n_docs`` of an array, in order."""

    first: int
    n_docs: int
    data: np.ndarray        # the slice's bytes
    doc_starts: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray      # byte offset of each word
    ends: np.ndarray
    doc: np.ndarray         # text of each word, counted from ``first``
    hashes: np.ndarray
    counts: np.ndarray      # words of each text
    sums: np.ndarray        # running sums that span hashes are made of

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal bytes give equal hashes."""
        if not len(starts):
            return np.empty(0, np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * _powers_for(len(self.data))[1][starts])

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every n-gram that lies within one text."""
        if len(self.doc) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        end = len(self.doc) - n + 1
        h = np.zeros(end, np.uint64)
        for k in range(n):
            h = h * _WORD_BASE + self.hashes[k:k + end]
        at = np.flatnonzero(self.doc[:end] == self.doc[n - 1:])
        return at, mix(h[at])


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def scan(texts: pa.Array, lower: bool = False, table: np.ndarray | None = None) -> Iterator[Words]:
    """Words of a string array, slice by slice; NULL has none.

    Hashes are of the bytes as ``table`` rewrites them; ``lower`` folds A-Z only.
    """
    table = LOWER if lower else table
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    whole = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _slice(first, whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], table)
        first = last


def _slice(first: int, data: np.ndarray, doc_starts: np.ndarray, table: np.ndarray | None) -> Words:
    n = len(data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[doc_starts] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    doc = np.searchsorted(doc_starts[1:], starts, side="right")
    up = _powers_for(n)[0]
    sums = np.zeros(n + 1, np.uint64)
    seen = data if table is None else table[data]
    np.cumsum((seen.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    n_docs = len(doc_starts) - 1
    words = Words(first, n_docs, data, doc_starts, starts, ends, doc, np.empty(0, np.uint64),
                  np.bincount(doc, minlength=n_docs), sums)
    words.hashes = words.spans(starts, ends)
    return words
