"""A byte-context model by prediction by partial matching, compiled for bulk scoring.

The trie of contexts is kept as n-grams: a context of up to ``DEPTH`` bytes and the byte
that follows. In a context seen ``t`` times, a following byte seen ``c`` times has
probability ``(c - 1/2) / t``; what is left is the escape to the context without its first
byte, where the bytes already ruled out are excluded. Because counts are fixed when texts
are scored, escape and exclusion become one factor per context.

A text is seen as its words in lower case, each followed by a space, then a line end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortkit.llm.text_arrays import LOWER

DEPTH = 5
_LOWER = LOWER.tobytes()
_GAP = b"\0" * DEPTH


def normal_text(text: bytes) -> bytes:
    return b" ".join([*text.translate(_LOWER).split(), b"\n"])


def context_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the normal texts, the byte and the ``DEPTH`` before it as one number,
    and where each text's bytes start. Zero bytes stand before a text."""
    data = np.frombuffer(_GAP + _GAP.join(texts), np.uint8)
    keys = np.zeros(len(data) - DEPTH, np.uint64)
    for back in range(DEPTH + 1):
        keys |= data[DEPTH - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    inside = np.ones(len(keys), bool)
    for k in range(DEPTH):
        inside[(starts[1:] - DEPTH) + k] = False
    return keys[inside], np.cumsum(sizes) - sizes


def at_order(keys: np.ndarray, order: int) -> np.ndarray:
    """Keys cut to ``order`` context bytes and the following byte, marked with their length."""
    return keys & np.uint64((1 << 8 * (order + 1)) - 1) | np.uint64((order + 1) << 56)


def count_contexts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of every order among ``keys``, with its count."""
    found, counts = np.unique(keys, return_counts=True)
    all_keys, all_counts = [], []
    for order in range(DEPTH, -1, -1):
        found, place = np.unique(at_order(found, order), return_inverse=True)
        counts = np.bincount(place, counts, len(found)).astype(np.int64)
        all_keys.append(found)
        all_counts.append(counts)
    return np.concatenate(all_keys), np.concatenate(all_counts)


def as_context(keys: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` context bytes of each key, marked as a context."""
    return keys >> np.uint64(8) & np.uint64((1 << 8 * order) - 1) | np.uint64((0x80 + order) << 56)


@dataclass
class ByteModel:
    """An open-addressed table: n-grams with the log10 of their probability, and contexts
    with the log10 of their escape factor."""

    slots: np.ndarray
    values: np.ndarray
    unseen: float

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        at, rows = _slot(keys, len(self.slots)), np.arange(len(keys))
        out = np.full(len(keys), -1)
        while len(rows):
            held = self.slots[at]
            hit = held == keys[rows]
            out[rows[hit]] = at[hit]
            further = ~hit & (held != 0)
            rows, at = rows[further], (at[further] + 1) % len(self.slots)
        return out

    def score(self, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each text, given its ``context_keys``."""
        total, sought = np.zeros(len(keys)), np.arange(len(keys))
        for order in range(DEPTH, -1, -1):
            own = keys[sought]
            at = self.find(at_order(own, order))
            hit = at >= 0
            total[sought[hit]] += self.values[at[hit]]
            sought = sought[~hit]
            if order and len(sought):
                context = self.find(as_context(own[~hit], order))
                total[sought] += np.where(context >= 0, self.values[context], 0)
        total[sought] += self.unseen
        return np.add.reduceat(total, starts) if len(starts) else np.zeros(0)

    def score_held(self, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a table that holds only some n-grams of full length: each text's log10
        probability of the bytes whose n-gram is held, the ``keys`` of all others, and how
        many of them each text has."""
        at = self.find(at_order(keys, DEPTH))
        missing = at < 0
        if not len(starts):
            return np.zeros(0), keys, np.zeros(0, int)
        held = np.where(missing, 0, self.values[at].astype(float))
        return np.add.reduceat(held, starts), keys[missing], np.add.reduceat(missing.astype(int), starts)


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - (size.bit_length() - 1))).astype(np.int64)


def _filled(keys: np.ndarray) -> np.ndarray:
    slots = np.zeros(1 << max(4, (2 * len(keys)).bit_length()), np.uint64)
    at, left = _slot(keys, len(slots)), keys
    while len(left):
        free = slots[at] == 0
        slots[at[free]] = left[free]
        later = slots[at] != left
        left, at = left[later], (at[later] + 1) % len(slots)
    return slots


def table_of(keys: np.ndarray, values: np.ndarray, unseen: float) -> ByteModel:
    """A table of distinct n-grams whose values are known."""
    model = ByteModel(_filled(keys), np.zeros(0, np.float32), unseen)
    model.values = np.zeros(len(model.slots), np.float32)
    model.values[model.find(keys)] = values
    return model


def compile_model(keys: np.ndarray, counts: np.ndarray) -> ByteModel:
    """Build the model from distinct n-grams and their counts. Whenever an n-gram is given,
    the same one without its first byte must be too, as is so when all n-grams with some
    least count are taken."""
    order_of = (keys >> np.uint64(56)).astype(int) - 1
    contexts = [np.unique(as_context(keys[order_of == k], k)) for k in range(1, DEPTH + 1)]
    slots = _filled(np.concatenate([keys, *contexts]))
    model = ByteModel(slots, np.zeros(len(slots), np.float32), 0.0)
    chance, times = np.zeros(len(slots)), np.zeros(len(slots))
    times[model.find(keys)] = counts
    for order in range(DEPTH + 1):
        own, n = keys[order_of == order], counts[order_of == order]
        if not order:
            p = (n - 0.5) / max(n.sum(), 1)
            model.unseen = float(np.log10((1 - p.sum()) / max(256 - len(own), 1)))
        else:
            group, place = np.unique(as_context(own, order), return_inverse=True)
            # A context occurs as often as its own n-gram, which counts rare followers too;
            # one at the start of a text has none.
            same = model.find(at_order(group, order - 1))
            occurs = np.maximum(np.bincount(place, n, len(group)), np.where(same >= 0, times[same], 0))
            p = (n - 0.5) / occurs[place]
            escape = 1 - np.bincount(place, p, len(group))
            open_mass = 1 - np.bincount(place, chance[model.find(at_order(own, order - 1))], len(group))
            model.values[model.find(group)] = np.log10(escape / np.maximum(open_mass, 1e-9))
        rows = model.find(own)
        chance[rows] = p
        model.values[rows] = np.log10(p)
    return model
