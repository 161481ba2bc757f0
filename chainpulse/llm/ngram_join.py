"""Group near copies: an exact Jaccard join on word n-grams, then components.

Two texts are linked when their n-gram sets overlap enough. All sets are put in
one order, frequent n-grams last. Then two linked texts must share several
n-grams near the front of that order, and only such pairs are compared in full.
How far the front reaches is each text's own choice: a longer prefix costs more
index rows but asks for more common n-grams, so a text whose first n-grams are
widespread takes a longer one. A pair needs as many common prefix n-grams as
the smaller of its two demands, and they must stand so far in front that what
follows can still make up the overlap. For texts of like size that is about half
the prefix, so near copies that differ a little too much never meet.

Those that meet all the same are told apart by sketches, a few bits for each
n-gram. A sketch can't hide a difference that is not there, so only pairs whose
sketches are alike enough need their whole sets, which are some twenty times larger.

Groups of near copies would still make a pair for every two members. So texts
are first compared with one centre per n-gram, the text where it stands
foremost. After that, only pairs that lie in different components are left.
Texts with equal sets are one node from the start.

Odd rows: a null text, or one without words, has an empty set and links with
nothing; a text shorter than an n-gram is one n-gram as a whole; repeated rows
give repeated results; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, stored
from chainpulse.llm.words import shingle_hashes

# Size of the table of frequent n-grams. It only arranges them: any order finds the same links.
FREQUENT = 1 << 16
COUNTED_AT_ONCE = 1 << 21
# A higher demand lets the n-grams that a group of near copies has in common into every prefix.
MOST_SHARED = 2
# Other texts that an n-gram outside the table is expected in.
RARE_OTHERS = 0.3
# What it costs to compare a pair in full, in index rows.
COMPARE_COST = 20
# Text whose n-grams a worker holds at once; they take some fifty times its size.
SLICE_BYTES = 2 << 20


def frequent_ngrams(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams with their document counts, sorted by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, "text", SLICE_BYTES):
            held += shingle_hashes(batch.column("text").to_pylist(), width)
            size += sum(map(len, held[-batch.num_rows:]))
            if size >= COUNTED_AT_ONCE:
                yield tally(held)
                held, size = [], 0
        if held:
            yield tally(held)

    def tally(sets: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(ngrams[n > 2].view(np.int64)), pa.array(n[n > 2].astype(np.int64))],
                                          ["ngram", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "ngram long, n long")
    top = counts.groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(FREQUENT).toPandas()
    ngrams = top["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], top["n"].to_numpy(np.int64)[order]


def choose_prefix(ngrams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix in the common order, and how many of its n-grams a partner must share."""
    known, counts = frequent
    others = np.full(len(ngrams), RARE_OTHERS)
    if len(known):
        at = np.searchsorted(known, ngrams).clip(max=len(known) - 1)
        others = np.where(known[at] == ngrams, counts[at], RARE_OTHERS)
    order = np.argsort(others, kind="stable")  # equal counts stay in the order of their hashes
    need = -(-percent * len(ngrams) // 100)
    shared = np.arange(1, min(MOST_SHARED, need) + 1)
    length = len(ngrams) - need + shared
    met = np.cumsum(others[order])[length - 1]
    best = int(np.argmin(length + met + COMPARE_COST * met / shared))
    return ngrams[order[:length[best]]], int(shared[best])


def sketch(ngrams: np.ndarray) -> bytes:
    """Whether an odd number of n-grams falls on each bit; there are two to four bits for each n-gram."""
    bits = 1 << max(6, (2 * len(ngrams) - 1).bit_length())
    met = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((met & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """So many n-grams at least stand in only one of the two sets with these sketches."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def prefixes(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per row: set size, a fingerprint and a sketch of the set, its prefix and its demand."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, text, width))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", SLICE_BYTES):
            sets = shingle_hashes(batch.column("text").to_pylist(), width)
            chosen = [choose_prefix(s, frequent.value, percent) if len(s) else (s, 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.cumsum([0, *(len(p) for p, _ in chosen)]).astype(np.int32),
                                         np.concatenate([p for p, _ in chosen]).view(np.int64)),
                pa.array([k for _, k in chosen], pa.int32())], ["doc_id", "n", "same", "sketch", "prefix", "demand"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        build, "doc_id long, n long, same binary, sketch binary, prefix array<long>, demand int")


def with_those_before(prefix: str) -> Column:
    """Each n-gram of a prefix with a fingerprint of the ``MOST_SHARED`` ones before it.

    Where two texts agree in both, they have met often enough further in front."""
    def entry(ngram: Column, place: Column) -> Column:
        before = F.xxhash64(*(F.get(prefix, place - k) for k in range(1, MOST_SHARED + 1)))
        return F.struct(ngram.alias("ngram"), F.when(place >= MOST_SHARED, before).alias("before"))

    return F.transform(prefix, entry)


def reaches(rest: str, before: str, sizes: str, percent: int) -> Column:
    """Can two sets overlap enough, if ``rest`` n-grams follow from a common one on
    and at most ``before`` common ones stand ahead of it?"""
    return F.expr(f"{100 + percent} * ({before} + {rest}) >= {percent} * ({sizes})")


def may_link(a: str, b: str, percent: int) -> Column:
    """Can a common n-gram at these places be among the first that two linked sets share?"""
    return reaches(f"least({a}.n - {a}.place, {b}.n - {b}.place)",
                   f"least({a}.place, {b}.place, {a}.demand - 1, {b}.demand - 1)", f"{a}.n + {b}.n", percent)


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave it open that their sets overlap enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([least_difference(x, y) for x, y in zip(
                batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())], np.int64)
            sizes = batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * sizes))

    sketches = stored(sets.where("n > 0").select("doc_id", "n", "sketch").join(ids(pairs), "doc_id"), "ngram-sketches")
    both = (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("of_a")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("of_b")), "b"))
    return both.select("a", "b", "of_a", "of_b", F.expr("n_a + n_b").alias("sizes")).mapInArrow(keep, "a long, b long")


def ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def compare(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", SLICE_BYTES):
            sets = shingle_hashes(batch.column("text").to_pylist(), width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["doc_id", "ngrams"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(ids(pairs), "doc_id")
    sets = stored(texts.mapInArrow(build, "doc_id long, ngrams binary"), "ngram-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("ngrams").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("ngrams").alias("of_b")), "b"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(overlap, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id it is linked to, for all but the smallest.

    Alternates two steps until nothing changes: hang a node's larger neighbours
    on its smallest neighbour, then do the same with the smaller ones.
    """
    edges, before = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")), None
    while True:
        both = edges.union(edges.select("u", "v"))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        larger = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = larger.join(low, "v").select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(
            F.col("u").alias("v"), F.col("m").alias("u")))).alias("e")).select("e.*").where("v != u").distinct()
        edges = stored(smaller, "links")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first())
        if now == before:
            return edges.select(F.col("v").alias("doc_id"), F.col("u").alias("component_id"))
        before = now


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Texts link when their sets of ``width``-word n-grams have a Jaccard
    similarity of ``percent`` hundredths or more.
    """
    sets = stored(prefixes(docs, doc_id, text, width, percent), "ngram-prefixes")
    nodes = stored(sets.where("same IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("doc_id", "n", "demand", "prefix")).alias("node")).select("same", "node.*"), "ngram-nodes")
    # Most n-grams stand in one text only and can't link anything; others stand too far back for even the smallest partner.
    same_ngram = Window.partitionBy("ngram")
    index = stored(nodes.select("doc_id", "n", "demand", F.posexplode(with_those_before("prefix")).alias("place", "at"))
                   .select("doc_id", "n", "demand", "place", "at.*")
                   .withColumns({"k": F.count("*").over(same_ngram), "least_n": F.min("n").over(same_ngram)})
                   .where("k > 1").where(reaches("n - place", "least(place, demand - 1)", "n + least_n", percent))
                   .drop("k", "least_n")
                   .withColumn("centre", F.min(F.struct("place", "doc_id", "n", "demand")).over(same_ngram)), "ngram-index")

    def shared(met: DataFrame, extra: str) -> DataFrame:
        """Of texts a and b that meet in an n-gram, the pairs that have enough of them in common, and how many."""
        return (met.where(F.expr(extra) & may_link("a", "b", percent))
                .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
                .agg(F.count("*").alias("n"), F.min(F.least("a.demand", "b.demand")).alias("demand"))
                .where("n >= demand"))

    # Two centres a text are enough here: what they miss is an open pair below.
    with_centre = index.select(F.col("centre").alias("a"), F.struct("place", "doc_id", "n", "demand").alias("b"))
    near = (shared(with_centre, "a.doc_id != b.doc_id").groupBy("b")
            .agg(F.min("a").alias("first"), F.max_by("a", "n").alias("closest"))
            .select(F.explode(F.array_distinct(F.array("first", "closest"))).alias("a"), "b"))
    options = docs, doc_id, text, width, percent
    near = stored(alike(stored(near, "centre-pairs"), sets, percent), "like-centre-pairs")
    links = stored(compare(near, *options), "centre-links")
    known = components(links)
    placed = (index.drop("centre").join(known, "doc_id", "left")
              .withColumn("component_id", F.coalesce("component_id", "doc_id"))
              .withColumns({"x": F.min("component_id").over(same_ngram), "y": F.max("component_id").over(same_ngram)})
              .where("x != y").drop("x", "y"))
    first_met = "a.doc_id < b.doc_id AND a.component_id != b.component_id AND coalesce(a.before != b.before, true)"
    pairs = stored(shared(placed.alias("a").join(placed.alias("b"), "ngram"), first_met).select("a", "b"), "open-pairs")
    pairs = stored(alike(pairs, sets, percent), "like-open-pairs")
    if not pairs.isEmpty():
        known = components(links.union(compare(pairs, *options)))
    of_set = nodes.select("same", F.col("doc_id").alias("first")).join(
        known.withColumnRenamed("doc_id", "first"), "first", "left")
    return (sets.select("doc_id", F.col("n").alias("n_shingles"), "same").join(of_set, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word n-grams."""
    return near_copies(documents(spark, root), width=3, percent=90)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of an earlier one; one without an id stays."""
    copies = near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
