"""Document fingerprints by consistent weighted sampling.

Each of a fingerprint's samples picks one term of the document, and a level of its weight, by
random draws that depend on the term alone (two gamma variates and a uniform one per term and
sample). Two documents pick the same with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights of all terms over the sum of the larger ones. Terms
are words, weighted by how often they occur.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from plantflow.llm.token_ids import stripped_pieces

SAMPLES = 64
#: Terms whose draws a task remembers, at 1 KB each.
REMEMBERED_TERMS = 150_000
_UNIFORM = np.uint64((1 << 21) - 1)
_DIGITS = 4  # hexadecimal digits of a sample


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def draws(terms: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term hash: r, ln c and beta per sample, where r and c are gamma(2, 1) and beta
    is uniform, as arrays of shape (terms, samples)."""
    steps = np.arange(1, 2 * samples + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)
    one, two = (_mix(terms[:, None] + part) for part in (steps[:samples], steps[samples:]))

    def part(bits: np.ndarray, at: int) -> np.ndarray:
        """One of the up to three uniform numbers of 21 bits that a 64-bit integer holds."""
        number = (bits >> np.uint64(at) & _UNIFORM).astype("i4").astype("f4")
        number += np.float32(0.5)
        number /= np.float32(1 << 21)
        return number

    r, c = -np.log(part(one, 0) * part(one, 21)), -np.log(part(two, 0) * part(two, 21))
    return r, np.log(c), part(one, 42)


class Sampler:
    """Makes fingerprints, remembering the draws of terms it has met."""

    def __init__(self, samples: int):
        self.samples = samples
        self._rows: dict[str, int] = {}
        self._hashes = np.zeros(REMEMBERED_TERMS, "u8")
        self._draws = np.zeros((REMEMBERED_TERMS, 3, samples), "f4")
        self._single = np.zeros((REMEMBERED_TERMS, samples), "f4")  # what a term of weight 1 reaches

    def _add(self, terms: list[str]) -> None:
        at = len(self._rows)
        new = slice(at, at + len(terms))
        self._hashes[new] = hashes = np.array(list(map(xxhash.xxh64_intdigest, terms)), "u8")
        r, log_c, beta = draws(hashes, self.samples)
        for i, drawn in enumerate((r, log_c, beta)):
            self._draws[new, i] = drawn
        self._single[new] = log_c - r * (1 - beta)
        self._rows.update(zip(terms, range(at, at + len(terms))))

    def fingerprint(self, text: str | None) -> str:
        """Hexadecimal fingerprint of a text's words; all zeros if it has none."""
        weights: Counter[str] = Counter()
        for block in stripped_pieces(text or ""):
            weights.update(block)
        del weights[""]
        best = np.full(self.samples, np.inf, "f4")
        chosen = np.zeros(self.samples, "u8")
        terms = list(weights)
        for at in range(0, len(terms), REMEMBERED_TERMS // 4):
            self._sample(terms[at : at + REMEMBERED_TERMS // 4], weights, best, chosen)
        return chosen.astype(">u2").tobytes().hex() if terms else "0" * _DIGITS * self.samples

    def _sample(self, terms: list[str], weights: Counter[str], best: np.ndarray, chosen: np.ndarray) -> None:
        """Hold the best term so far of every sample against ``terms``."""
        new = [t for t in terms if t not in self._rows]
        if len(self._rows) + len(new) > REMEMBERED_TERMS:
            self._rows.clear()
            new = terms
        if new:
            self._add(new)
        rows = np.array(list(map(self._rows.__getitem__, terms)))
        weight = np.array(list(map(weights.__getitem__, terms)), "f4")
        reach = self._single.take(rows, axis=0)
        more = np.flatnonzero(weight > 1)  # at weight 1 the level is always 0
        r, log_c, beta = self._draws.take(rows[more], axis=0).transpose(1, 0, 2)
        levels = np.floor(np.log(weight[more])[:, None] / r + beta)
        reach[more] = log_c - r * (levels - beta + 1)
        first = reach.argmin(axis=0)
        each = np.arange(self.samples)
        level = np.zeros(self.samples, "f4")
        repeated = weight[first] > 1
        level[repeated] = levels[np.searchsorted(more, first[repeated]), each[repeated]]
        better = reach[first, each] < best
        best[better] = reach[first, each][better]
        picked = _mix(self._hashes[rows[first]] + level.astype("i8").astype("u8"))
        chosen[better] = picked[better]


@lru_cache(maxsize=2)
def sampler(samples: int) -> Sampler:
    """The process's sampler: Python workers serve many tasks."""
    return Sampler(samples)


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of each whole text, four hexadecimal digits a sample.

    Equal texts have equal fingerprints. A null text counts as empty; texts without words
    share the fingerprint of zeros.
    """

    @arrow_udf("string")
    def sample(texts: pa.Array) -> pa.Array:
        of = sampler(samples).fingerprint
        return pa.array([of(t.as_py()) for t in texts], pa.string())

    return sample(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' generalised
    Jaccard similarity, from 0 to 1; null if either is null."""

    @arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(ones.to_pylist(), others.to_pylist()):
            if a is None or b is None:
                found.append(None)
                continue
            x, y = (np.frombuffer(bytes.fromhex(v), "u2") for v in (a, b))
            found.append(float((x == y).mean()))
        return pa.array(found, pa.float64())

    return compare(one, other)
