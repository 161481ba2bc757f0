"""Fill-in-the-middle: move a stretch of a text to its end, so that a model
trained on the result learns to fill gaps.

A text is cut twice between units, which are runs of the letters A to Z and
single other characters, so no word is torn. Its bytes lie in blocks of fixed
length, and a Fenwick tree over the blocks holds how many units and code points
start in each. Halving steps down the tree find the block that holds a cut and
the counts before it; only that block is then looked at letter by letter.

    psm:  <P> prefix <S> suffix <M> middle
    spm:  <S> suffix <P> prefix <M> middle

Odd rows: a null text counts as an empty one; an empty text, and one that holds
one of the marks already, stays plain; repeated rows are cut alike, because the
cuts follow from the document's number alone; a null number is a number of its
own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.llm.common import documents, small_batches

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 2048
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
# Out of a hundred texts.
PLAIN = 10
SUFFIX_FIRST = 20


class TextBlocks:
    """Where the units of a text begin, by a Fenwick tree over its blocks."""

    def __init__(self, text: bytes):
        self.bytes = np.frombuffer(text, np.uint8)
        self.n_blocks = -(-len(text) // BLOCK_BYTES)
        before = np.zeros((self.n_blocks + 1, 2), np.int64)
        if text:
            edges = np.arange(0, len(text), BLOCK_BYTES)
            for k, starts in enumerate(self._starts(0, len(text))):
                np.cumsum(np.add.reduceat(starts, edges, dtype=np.int64), out=before[1:, k])
        self.n_units, self.n_points = before[-1].tolist()
        # Node i counts the blocks from i less its lowest set bit up to i.
        node = np.arange(self.n_blocks + 1)
        self.tree = (before - before[node & (node - 1)]).tolist()

    def _starts(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether a unit, and whether a code point, begins at each byte of a range."""
        points = FIRST_BYTE[self.bytes[start:end]]
        letters = LETTER[self.bytes[max(start - 1, 0):end]]
        if start == 0:
            letters = np.concatenate([[False], letters])
        return points & ~(letters[1:] & letters[:-1]), points

    def cut(self, units: int) -> tuple[int, int]:
        """The bytes and code points that the first ``units`` units take."""
        block = points = 0
        for step in (1 << k for k in reversed(range(self.n_blocks.bit_length()))):
            if block + step <= self.n_blocks and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                points += self.tree[block][1]
        start = block * BLOCK_BYTES
        if block == self.n_blocks:
            return len(self.bytes), points
        unit_starts, point_starts = self._starts(start, start + BLOCK_BYTES)
        at = int(np.flatnonzero(unit_starts)[units])
        return start + at, points + int(np.count_nonzero(point_starts[:at]))


def rearranged(text: bytes, draws: list[int], plain: int, suffix_first: int) -> tuple:
    """Unit count, form, code points of prefix and middle, and the new text."""
    blocks = TextBlocks(text)
    n = blocks.n_units
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= 100 - plain:
        return n, "plain", None, None, text
    (a, chars_a), (b, chars_b) = map(blocks.cut, sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", chars_a, chars_b - chars_a, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return n, "psm", chars_a, chars_b - chars_a, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every input column under ``row``, with ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``plain`` and ``suffix_first`` are per cent of the texts; ``seed`` and the
    document's number alone decide how a text is cut.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            digests = [sha256(f"{seed}:{number}".encode()).hexdigest() for number in batch.column("number").to_pylist()]
            rows = [rearranged(t or b"", [int(d[i:i + 8], 16) for i in (0, 8, 16, 24)], plain, suffix_first)
                    for t, d in zip(texts, digests)]
            columns = zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))
            n, form, prefix, middle, output = (pa.array(values, kind) for values, kind in columns)
            yield pa.RecordBatch.from_arrays([batch.column("row"), n, form, prefix, middle, output.cast(pa.string())],
                                             ["row", "n", "form", "prefix_chars", "middle_chars", "output"])

    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(doc_id).cast("string").alias("number"))
    return held.mapInArrow(rearrange, T.StructType([held.schema["row"]]).add("n", "long").add("form", "string")
                           .add("prefix_chars", "long").add("middle_chars", "long").add("output", "string"))


def restored_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text as it was before it was rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_text_digests(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut, with digests of the new text and of the old one restored from it."""
    return fill_in_middle(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
