"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of ten normalised words. The set of their
hashes goes to every task as a broadcast; each document slides the same window
over its own words, looks the hashes up, and checks every hit against the
windows' words, so a hash clash never marks a clean document.

A benchmark larger than one broadcast is handled in blocks of bounded size: the
documents pass through one scan step per block, each adding its hits.

Odd rows: a null or empty text has no words and no hits; an item without words
is ignored; an item without an id still marks words but is not listed; repeated
items count once; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents
from chainpulse.sources.tables import read_table

WINDOW = 10
# Benchmark text held by one broadcast, in characters; more makes more blocks.
BLOCK_CHARS = 20_000_000

# Letters become lower case, digits and bytes beyond ASCII stay, the rest parts words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
MIX = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)
FILTER_BITS = 22


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One hash for every run of ``length`` words."""
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += each[k:k + n] * MIX[k]
    return total ^ (total >> np.uint64(29))


class WindowIndex:
    """The windows of a block of items, by length: most have ten words, those
    of shorter items fewer."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.items: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = normal_words(text)
            length = min(WINDOW, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                self.items[length][tuple(words[i:i + length])].add(item)
        self.filters = {}
        for length, windows in self.items.items():
            seen = np.zeros(1 << FILTER_BITS, bool)
            for window in windows:
                seen[window_hashes(list(window), length) >> np.uint64(64 - FILTER_BITS)] = True
            self.filters[length] = seen

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by any window, and the items they come from."""
        ranges, found = [], set()
        for length, seen in self.filters.items():
            hashes = window_hashes(words, length)
            for i in np.flatnonzero(seen[hashes >> np.uint64(64 - FILTER_BITS)]).tolist():
                if items := self.items[length].get(tuple(words[i:i + length])):
                    ranges.append((i, i + length))
                    found |= items
        return ranges, found


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """Items in blocks of bounded size, streamed through the driver one by one."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).distinct()
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
              item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every input column under ``row``; ``hits`` lists covered word positions
    as [start, end) pairs in a row, ``items`` the ids of the items found."""
    out = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = list(map(docs.sparkSession.sparkContext.broadcast, item_blocks(benchmark, item_id, item_text)))
    for block in blocks or [docs.sparkSession.sparkContext.broadcast([])]:
        out = out.mapInArrow(_scanner(block), out.schema)
    return out


def _scanner(block):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(block.value)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, before, known in zip(*(batch.column(c) for c in ("text", "hits", "items"))):
                words = normal_words(text.as_py())
                ranges, found = index.hits(words)
                earlier = before.as_py()
                counts.append(len(words))
                hits.append(merged(ranges + list(zip(earlier[::2], earlier[1::2]))))
                items.append(sorted({*known.as_py(), *(found - {None})}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["row", "text", "n_words", "hits", "items"])
    return scan


def merged(ranges: list[tuple[int, int]]) -> list[int]:
    """Overlapping ranges joined, as a flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_hits(docs, read_table(spark, root, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (a, x) -> x - a)")  # ends minus starts: the signs alternate
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage."""
    return find_hits(docs, benchmark).where(F.size("hits") == 0).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut out of their text."""
    found = find_hits(docs, benchmark, text)

    @F.pandas_udf("string")
    def cut(texts, hits):
        return texts.combine(hits, remove_words)

    fields = [cut(F.col("text"), F.col("hits")).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*fields)


def remove_words(text: str | None, hits) -> str | None:
    """The text without the words at the given positions and what lies between them."""
    if text is None or not len(hits):
        return text
    words = [m.span() for m in re.finditer("[A-Za-z0-9\\x80-\\U0010ffff]+", text)]
    kept, at = [], 0
    for start, end in zip(hits[::2], hits[1::2]):
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]
