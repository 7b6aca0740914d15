"""Byte-pair merging over many pre-tokens at once.

A batch of pre-tokens is one flat array of symbols with the start of each
sequence beside it.  Every round looks up the rank of all neighbouring pairs,
takes the lowest rank of each sequence and merges that pair wherever it occurs
in the sequence.  A pair can only be formed by merges of lower rank, so this
gives the symbols that merging one pair at a time gives.  Sequences without a
known pair leave the batch.
"""

from __future__ import annotations

import functools
import json

import numpy as np

#: Pre-tokens merged in one go: their arrays stay within a core's cache.
BLOCK = 1 << 15
_NONE = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    if printable in Latin-1, otherwise the next free code point from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class RaggedBpe:
    """Merge rules of a byte-level vocabulary, applied to batches of byte strings."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int32)
        self.last = np.array([vocab[x + word_end] for x in letters], np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each word has."""
        blocks = [self._encode(words[i : i + BLOCK]) for i in range(0, len(words), BLOCK)]
        if not blocks:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        return np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[raw[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            rank = self._ranks(symbols, owner)
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbols)]))
            over = lowest == _NONE
            if over.any():
                done.append((owner[over], symbols[over]))
            at = np.flatnonzero((rank == lowest) & ~over)
            # In a run such as "aaa" the pairs overlap: every second one merges.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1]) if len(at) else at
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        owner = np.concatenate([o for o, _ in done])
        symbols = np.concatenate([s for _, s in done])
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; none at a sequence's end."""
        out = np.full(len(symbols), _NONE, np.int32)
        key = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (owner[:-1] == owner[1:])
        out[:-1][known] = self.ranks[at[known]]
        return out


@functools.lru_cache(maxsize=4)
def load(path: str) -> RaggedBpe:
    """The merge rules in a tokenizer's JSON file, read once in each process."""
    with open(path, encoding="utf-8") as fh:
        model = json.load(fh)["model"]
    return RaggedBpe(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
