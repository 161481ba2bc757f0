"""Remove passages that an earlier document already holds.

Every 50-byte string that also starts in a document with a smaller id is cut,
wherever such strings overlap. Sorting all suffixes of a corpus would move each
byte many times, so strings are first dealt out by a mark that depends on their
content alone: the smallest hash among the short grams inside. Equal strings
have equal marks, and marks that only one document has are dropped at once.

Whole copies of an earlier text lose everything and are left out of all this.
Equal pieces of text are merged into one with its earliest document, so a
passage costs the same to sort however many documents share it. What was found
in a piece is then joined back to the documents that hold it.

The different pieces are sorted from shallow to deep. Multikey quicksort orders the
suffixes with one mark by their first 16 bytes: each group is split by a pivot into lower, equal
and higher ones, and only the equal ones go on to the next eight bytes. Groups that
then still stand together share long passages, for which such steps are wasteful.
Blind tries part them: strings are compared with one leaf of their group and branch
off at the first byte that differs. Groups that lie in one document are dropped at
every step. All groups take a step at once, so the work is a few array operations.

Odd rows: a null text counts as empty; texts under 50 bytes lose nothing; of
repeated rows with one id none is earlier than the other; an empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, stored, with_row
from chainpulse.llm.words import ODD, mixed, powers

LENGTH = 50
GRAM = 16
VALUES = mixed(np.arange(256, dtype=np.uint64) + np.uint64(ODD))
# Pieces of text gathered before they are sorted; those with one mark stay together.
PIECES = 20_000
# Bytes that quicksort looks at, in words of eight; tries start there.
SHALLOW = 16


def marks(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string of a text, the smallest hash of the grams inside it."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * powers(ODD, len(data)), dtype=np.uint64)])
    low = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(pow(ODD, -1, 1 << 64), len(data) - GRAM + 1))
    width, reach = LENGTH - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low


def runs(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal marks start and end."""
    edges = np.flatnonzero(np.r_[True, low[1:] != low[:-1], True]) if len(low) else np.zeros(1, int)
    return edges[:-1], edges[1:]


def slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parts of an array, which may overlap, laid end to end."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def group_edges(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups start in an array ordered by group, and their sizes."""
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
    return first, np.diff(np.r_[first, len(group)])


def in_several(docs: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which strings are in a group of more than one document."""
    if not len(group):
        return np.empty(0, bool)
    first, sizes = group_edges(group)
    return np.repeat(np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first), sizes)


def quicksort(word: np.ndarray, starts: np.ndarray, docs: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that share their first bytes with one of another document, ordered by
    group, and their groups. ``word`` has eight bytes as a number from each place on;
    ``group`` has ascending numbers, and only strings with one number can be equal."""
    left, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    found, groups = [np.empty((2, 0), np.int64)], 0
    while True:
        together = in_several(docs[left], group)
        done = together & (depth == SHALLOW)
        found.append(np.stack([left[done], group[done] + groups]))
        groups += int(group[-1]) + 1 if len(group) else 0
        left, group, depth = (x[together & ~done] for x in (left, group, depth))
        if not len(left):
            return tuple(np.concatenate(found, axis=1))
        first, sizes = group_edges(group)
        key = word[starts[left] + depth]
        a, b, c = key[first], key[first + sizes // 2], key[first + sizes - 1]
        pivot = np.repeat(np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes)
        sides = [np.flatnonzero(side) for side in (key < pivot, key == pivot, key > pivot)]
        own = np.repeat(np.arange(len(first)), sizes)
        counts = np.stack([np.bincount(own[side], minlength=len(first)) for side in sides], 1)
        begin = (np.cumsum(counts) - counts.ravel()).reshape(counts.shape)
        before, deeper = left, depth
        left, depth = np.empty_like(left), np.empty_like(depth)
        for k, side in enumerate(sides):
            # A side's strings keep their order, so each group's are moved as one stretch.
            place = np.arange(len(side)) + np.repeat(begin[:, k] - np.cumsum(counts[:, k]) + counts[:, k], counts[:, k])
            left[place], depth[place] = before[side], deeper[side] + 8 * (k == 1)
        group = np.repeat(np.arange(counts.size), counts.ravel())


def common_bytes(word: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` have in common, given that the shallow ones agree."""
    common, left = np.full(len(a), LENGTH), np.arange(len(a))
    for step in [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]:
        differ = word[a[left] + step] ^ word[b[left] + step]
        here = differ != 0
        lowest = differ[here] & (~differ[here] + np.uint64(1))
        common[left[here]] = step + (np.frexp(lowest.astype(float))[1] - 1) // 8
        left = left[~here]
    return common


def repeated_starts(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Which of the strings starting at ``starts`` also start in an earlier document.

    Sorting begins with one group, or with those in ``group`` if equal strings
    are known to share one."""
    word = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # not copied
    left, group = quicksort(word, starts, docs, np.zeros(len(starts), np.int64) if group is None else group)
    hits = [np.empty(0, np.int64)]
    while len(left):
        first, sizes = group_edges(group)
        common = common_bytes(word, starts[left], np.repeat(starts[left[first]], sizes))
        same = common == LENGTH  # at least the leaf itself
        equal = left[same]
        first, sizes = group_edges(group[same])
        hits.append(equal[docs[equal] > np.repeat(np.minimum.reduceat(docs[equal], first), sizes)])
        left, group, common = left[~same], group[~same], common[~same]
        # A branch is known by where it leaves the leaf's path and by its byte there.
        branch = (group * LENGTH + common) * 256 + data[starts[left] + common]
        order = np.argsort(branch, kind="stable")
        left, branch = left[order], branch[order]
        together = in_several(docs[left], branch)
        left, group = left[together], np.unique(branch[together], return_inverse=True)[1]
    return np.sort(np.concatenate(hits))


def sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to cut in different pieces that come in the order of their marks.

    A piece whose ``latest`` document isn't its ``holder`` goes as a whole from
    all but the holder; ``inside`` lists what the holder itself loses.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        mark = batch.column("mark").to_numpy()
        start = int(np.searchsorted(mark, mark[-1]))
        if start or held and held[-1].column("mark")[-1].as_py() != mark[0]:
            held.append(batch.slice(0, start))
            if sum(map(len, held)) >= PIECES:
                yield sort_part(pa.Table.from_batches(held))
                held = []
        held.append(batch.slice(start))
    if held:
        yield sort_part(pa.Table.from_batches(held))


def sort_part(table: pa.Table) -> pa.RecordBatch:
    mark, holder, latest = (table.column(c).to_numpy() for c in ("mark", "holder", "latest"))
    # A piece that is alone with its mark has no string in common with others.
    alone = np.r_[True, mark[1:] != mark[:-1], True]
    several = np.flatnonzero(~(alone[:-1] & alone[1:]))
    pieces = table.column("piece").take(pa.array(several))
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(pieces.to_pylist()) + bytes(8), np.uint8)
    begin = np.cumsum(sizes) - sizes
    fits = np.zeros(len(data) + 1, np.int8)
    fits[begin] = 1
    fits[begin + sizes - LENGTH + 1] -= 1
    fits = np.cumsum(fits, dtype=np.int8)[:-LENGTH].astype(bool)
    # Equal strings fall into one share, so the shares of a large part are sorted one after the other.
    shares = min(len(several) // PIECES + 1, 255)
    share = (data[:len(fits)] * np.uint8(31) + data[20:20 + len(fits)] * np.uint8(17) + data[40:40 + len(fits)]) % shares
    hits = [np.empty(0, np.int64)]
    docs, of_mark = holder[several], np.cumsum(np.r_[0, np.diff(mark[several]) != 0][:len(several)])
    for k in range(shares):
        starts = np.flatnonzero(fits & (share == k))
        own = np.searchsorted(begin, starts, "right") - 1
        hits.append(starts[repeated_starts(data, starts, docs[own], of_mark[own])])
    hit = np.sort(np.concatenate(hits))
    piece = np.searchsorted(begin, hit, "right") - 1
    first = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (hit[1:] != hit[:-1] + 1)][:len(hit)])
    last = np.r_[first[1:], len(hit)][:len(first)] - 1
    edges = np.stack([hit[first], hit[last] + LENGTH], 1) - begin[piece[first]][:, None]
    counts = np.zeros(len(table), np.int64)
    np.add.at(counts, several[piece[first]], 2)
    inside = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(edges.ravel()))
    found = pa.table([table.column("piece"), table.column("holder"), inside], ["piece", "holder", "inside"])
    found = found.filter(pa.array((latest != holder) | (counts > 0))).combine_chunks()
    return pa.RecordBatch.from_arrays([codes(found.column("piece")), *(found.column(c).combine_chunks() for c in ("holder", "inside"))],
                                      ["code", "holder", "inside"])


def codes(pieces: pa.ChunkedArray) -> pa.Array:
    """A short name for each piece, which only equal ones share."""
    return pa.array([hashlib.md5(piece).digest() for piece in pieces.to_pylist()], pa.binary())


def cut_out(batch: pa.RecordBatch) -> pa.Table:
    """The different pieces of texts that lie under shared marks, the earliest and
    latest document with each, and all ``docs`` that hold it, with the places (``at``)."""
    found = []
    for value, shared in zip(batch.column("text"), batch.column("marks")):
        data = np.frombuffer(value.as_py().encode(), np.uint8)
        low = marks(data)
        starts, ends = runs(low)
        wanted = np.isin(low[starts].view(np.int64), shared.values.to_numpy())
        starts, sizes = starts[wanted], (ends - starts)[wanted] + LENGTH - 1
        found.append((low[starts].view(np.int64), starts, sizes, slices(data, starts, sizes)))
    mark, at, sizes, pieces = map(np.concatenate, zip(*found))
    offsets = np.cumsum(np.r_[0, sizes]).astype(np.int32)
    doc = pa.array(np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found]))
    piece = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(pieces)])
    merged = pa.table([pa.array(mark), piece, doc, pa.array(at)], ["mark", "piece", "doc", "at"]).group_by(
        ["mark", "piece"], use_threads=False).aggregate([("doc", "min"), ("doc", "max"), ("doc", "list"), ("at", "list")])
    columns = [merged.column(c) for c in ("mark", "piece", "doc_min", "doc_max", "doc_list", "at_list")]
    return pa.table([*columns, codes(merged.column("piece"))], ["mark", "piece", "holder", "latest", "docs", "at", "code"])


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``size`` in bytes of texts that an earlier document holds as a whole."""
    known = texts.select("doc_id", F.octet_length("text").alias("size"), F.unhex(F.md5(F.col("text").cast("binary"))).alias("whole")).where(
        F.col("size") >= LENGTH)
    first = known.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    return known.join(first, "whole").where("doc_id != first").select("doc_id", "size").distinct()


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``cuts``: byte ranges [start, end) to remove, flat and unordered."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [np.unique(marks(np.frombuffer((t or "").encode(), np.uint8))) for t in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(m) for m in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["mark", "doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            yield from cut_out(batch).to_batches()

    whole = stored(later_copies(texts), "whole-copies")
    # Dealt out once, for counting and for joining.
    marked = texts.join(whole, "doc_id", "left_anti").mapInArrow(mark, "mark long, doc_id long").repartition("mark")
    shared = marked.groupBy("mark").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x != y").select("mark")
    per_text = stored(marked.join(shared.hint("shuffle_hash"), "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks")),
                      "shared-marks")
    pieces = stored(texts.join(per_text.hint("shuffle_hash"), "doc_id").mapInArrow(
        cut, "mark long, piece binary, holder long, latest long, docs array<long>, at array<long>, code binary")
        .withColumn("size", F.length("piece")), "shared-pieces")
    found = stored(pieces.select("mark", "piece", "holder", "latest").repartition("mark")
                   .groupBy("mark", "piece").agg(F.min("holder").alias("holder"), F.max("latest").alias("latest"))
                   .sortWithinPartitions("mark").mapInArrow(sort_pieces, "code binary, holder long, inside array<long>"), "repeated-pieces")
    held = (pieces.select("code", "size", "docs", "at").join(found.hint("shuffle_hash"), "code")
            .select("size", "holder", "inside", F.explode(F.arrays_zip("docs", "at")).alias("place"))
            .select("size", "holder", "inside", F.col("place.docs").alias("doc_id"), F.col("place.at").alias("at")))
    cuts = held.select("doc_id", F.when(
        F.col("doc_id") > F.col("holder"), F.array("at", F.col("at") + F.col("size"))).otherwise(
        F.transform("inside", lambda x: x + F.col("at"))).alias("cuts")).where(F.size("cuts") > 0)
    every = cuts.union(whole.select("doc_id", F.array(F.lit(0).cast("long"), F.col("size").cast("long"))))
    return every.groupBy("doc_id").agg(F.flatten(F.collect_list("cuts")).alias("cuts"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every input column under ``row``, with the bytes ``kept``, how many were
    ``removed`` and in how many ``spans``."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            kept, removed, spans = [], [], []
            for value, cuts in zip(batch.column("text"), batch.column("cuts")):
                raw = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if cuts.is_valid:
                    flat = cuts.values.to_numpy()
                    np.add.at(edges, flat[::2], 1)
                    np.add.at(edges, flat[1::2], -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept.append(raw[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64())], ["row", "kept", "removed", "spans"])

    cuts = stored(find_repeats(docs, doc_id, text), "repeat-cuts").withColumnRenamed("doc_id", "of")
    held = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return held.join(cuts.hint("shuffle_hash"), F.col("id") == F.col("of"), "left").select("row", "text", "cuts").mapInArrow(
        remove, with_row(held, "kept binary, removed long, spans long"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of what is left."""
    left = remove_repeats(documents(spark, root).select("doc_id", "text"))
    return left.select("row.doc_id", (F.length("kept") + F.col("removed")).alias("n_bytes"), F.col("removed").alias("n_removed"),
                       F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
