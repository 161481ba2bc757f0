"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period q, at least four periods and six
words long, that no neighbouring word continues. Text that generators or broken
templates leave behind has such runs; all but the first period can go.

Words are appended to a text piece by piece. For each power of two, blocks of
that many words are completed as the text grows. The catcher of a completed block
waits for it to come back one to two block lengths later: it compares its hash with
those of all suffixes of that length. Where the block before it comes back too, at
the same distance, the words in between make a square, a stretch followed by
itself. Squares are compared word by word, grow in both directions, and merge into
one stretch per period; a stretch that reaches the end grows on with the text. Every
run has at least two such blocks for its own period, so none is missed, and each
word is looked at once for each power of two.

Odd rows: a null text has no words and no runs; repeated rows are treated alike; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.llm.common import small_batches
from chainpulse.llm.words import ODD, mixed, powers

LEAST_PERIODS = 4
LEAST_WORDS = 6
UNDO = pow(ODD, -1, 1 << 64)
# Words appended at once, as many as array operations suit.
PIECE_WORDS = 1 << 16


class SquareCatchers:
    """The repeated stretches of a growing text of numbered words."""

    def __init__(self):
        self.words = np.empty(0, np.int64)
        self.sums = np.zeros(1, np.uint64)
        self.caught_up: dict[int, int] = {}
        # Latest stretch [left, right) of each period, and all that ended before it.
        self.growing: dict[int, list[int]] = {}
        self.ended: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        n_before = len(self.words)
        self.words = np.concatenate([self.words, words])
        weighted = mixed(words.astype(np.uint64) + np.uint64(ODD)) * powers(ODD, len(self.words))[n_before:]
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(weighted, dtype=np.uint64)])
        for period, stretch in self.growing.items():
            if stretch[1] == n_before:
                stretch[1] += self._alike(n_before - period, n_before)
        size = 1
        while LEAST_PERIODS * size <= len(self.words):
            self._catch(size)
            size *= 2

    def _hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        back = powers(UNDO, len(self.words))
        return (self.sums[starts + size] - self.sums[starts]) * back[starts]

    def _catch(self, size: int) -> None:
        """Let the blocks of ``size`` words meet the suffixes that are new."""
        start, end = self.caught_up.get(size, 2 * size), len(self.words) - size + 1
        if start >= end:
            return
        self.caught_up[size] = end
        first = start // size - 1
        blocks = self._hashes(np.arange(first, (end - 1) // size) * size, size)
        waiting = np.repeat(blocks, size)[start % size:][:end - start]
        back = start + np.flatnonzero(self._hashes(np.arange(start, end), size) == waiting)
        block = (back // size - 1) * size
        both = self._hashes(block - size, size) == self._hashes(back - size, size)
        lefts, periods, rights = block[both] - size, (back - block)[both], back[both] + size
        if not len(lefts):
            return
        # Squares inside a stretch of a shorter period only repeat it.
        known = np.array([(l, r) for q, (l, r) in self.growing.items() if q < size]
                         + [(l, r) for l, r, q in self.ended if q < size], np.int64).reshape(-1, 2)
        known = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
        new = reach[np.searchsorted(known[:, 0], lefts, "right")] < rights
        lefts, periods = lefts[new], periods[new]
        order = np.lexsort((lefts, periods))
        lefts, periods = lefts[order], periods[order]
        edges = np.flatnonzero(np.diff(periods, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            self._merge(int(periods[a]), lefts[a:b])

    def _merge(self, period: int, lefts: np.ndarray) -> None:
        """Turn squares of one period, in order, into stretches."""
        at = 0
        while True:
            stretch = self.growing.get(period)
            if stretch:
                at = max(at, int(np.searchsorted(lefts, stretch[1] - period)))
            if at == len(lefts):
                return
            left = int(lefts[at])
            right = left + period + self._alike(left, left + period)
            left -= self._alike_before(left, left + period)
            if right - left >= 2 * period:
                if stretch:
                    self.ended.append((*stretch, period))
                self.growing[period] = [left, right]
            at += 1

    def _alike(self, a: int, b: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on, where ``b`` is later."""
        return self._count(lambda i, j: self.words[a + i:a + j], lambda i, j: self.words[b + i:b + j], len(self.words) - b)

    def _alike_before(self, a: int, b: int) -> int:
        """How many words before ``a`` equal those before ``b``."""
        return self._count(lambda i, j: self.words[a - j:a - i][::-1], lambda i, j: self.words[b - j:b - i][::-1], a)

    @staticmethod
    def _count(one, other, limit: int) -> int:
        done, step = 0, 64
        while done < limit:
            to = min(done + step, limit)
            differ = np.flatnonzero(one(done, to) != other(done, to))
            if len(differ):
                return done + int(differ[0])
            done, step = to, step * 2
        return limit

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run so far, by start, then period."""
        found: dict[tuple[int, int], int] = {}
        for left, right, period in self.ended + [(*s, q) for q, s in self.growing.items()]:
            if right - left >= max(LEAST_PERIODS * period, LEAST_WORDS):
                found[left, right] = min(period, found.get((left, right), period))
        return sorted((left, right - left, period) for (left, right), period in found.items())


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    catchers = SquareCatchers()
    for i in range(0, len(words), PIECE_WORDS):
        catchers.append(numbered[i:i + PIECE_WORDS])
    return catchers.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = compress(words, keep.tolist())
    return b" ".join(words)


RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every input column under ``row``, with the text's ``runs`` and the
    ``collapsed`` text, in which each run keeps its first period only."""
    run = pa.struct([(name, pa.int64()) for name in RUN.names])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            # Splitting bytes parts words at blanks and ASCII control spaces only.
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [periodic_runs(words) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([[dict(zip(RUN.names, r)) for r in runs] for runs in found], pa.list_(run)),
                 pa.array(map(collapsed, texts, found), pa.binary()).cast(pa.string())],
                ["row", "runs", "collapsed"])

    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return held.mapInArrow(collapse, T.StructType([held.schema["row"]]).add("runs", T.ArrayType(RUN)).add("collapsed", "string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of
    all runs and of the collapsed text."""
    longest = F.reduce("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
