"""Token files: documents as ids in 64-bit words, in order of their numbers.

Each word holds a selector in its top four bits and as many equally wide ids as
fit in the other sixty: sixty of one bit, five of twelve bits, three of twenty.
An id too wide for that escapes into a word of its own. The ids of a file are
cut into blocks of fixed length, and the file's tail says where each block and
each document starts, so any document is read by decoding its blocks alone, with
a few array operations each.

    "S8BTOKEN" | packed words | block starts | document ids | document starts |
    counts of documents, blocks and ids | "S8BTOKEN"

All numbers are little-endian and 64 bits wide; block starts count words,
document starts count ids of the file.

Tasks write files of bounded size under names of their own. A list of the files,
stored as Parquet, decides which ones count, so what a lost or repeated task
leaves behind is never read. The folder may be any that pyarrow can open: a
shared disk, S3, GCS or HDFS.

Odd rows: a null text is written like an empty one, as the end id alone; repeated
rows are written one by one; a null document id sorts first and comes back null;
an empty table gives an empty list and no documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainpulse.llm.common import documents, small_batches
from chainpulse.session import run_folder
from chainpulse.sinks.files import write_stage

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
END = 2
MARK = b"S8BTOKEN"
# Bits of one id by selector; the last one is the escape.
WIDTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
COUNTS = np.array([60 // w for w in WIDTHS])
# The narrowest selector for an id of each number of bits.
NARROWEST = np.searchsorted(WIDTHS, np.arange(61)).astype(np.uint8)
# The same for each id of up to 16 bits, which most are.
SHORT = NARROWEST[np.frexp(np.arange(1 << 16))[1]]
BLOCK_IDS = 1 << 15
# A file ends with the document that reaches one of these.
FILE_IDS = 1 << 25
FILE_DOCUMENTS = 1 << 20
REMEMBERED_PARTS = 400_000
# Text encoded at once; its words and ids take many times its size.
SLICE_BYTES = 1 << 20
NO_ID = -(1 << 63)


# ---------------------------------------------------------------- packing

def packed(ids: np.ndarray) -> np.ndarray:
    """``ids`` in as few words as taking the fullest word each time gives."""
    n = len(ids)
    ids = np.concatenate([ids, np.zeros(COUNTS[0], np.uint64)]).astype(np.uint64)
    widest = {1: SHORT[ids] if ids.max() < len(SHORT) else NARROWEST[np.frexp(ids.astype(np.float64))[1]]}
    # The widest of the next c ids, from two overlapping shorter stretches.
    for c in sorted(COUNTS.tolist())[1:]:
        half = max(k for k in widest if k < c and 2 * k >= c or k == c - 1)
        a = widest[half]
        widest[c] = np.maximum(a[:len(a) - (c - half)], a[c - half:])
    selector = np.full(n, len(WIDTHS) - 1, np.uint8)
    for k in range(len(WIDTHS) - 2, -1, -1):
        selector[widest[int(COUNTS[k])][:n] <= k] = k
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts] if n else selector
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k, width in enumerate(WIDTHS):
        own = np.flatnonzero(chosen == k)
        if len(own):
            places = np.arange(COUNTS[k])
            held = ids[starts[own, None] + places] << (places * width).astype(np.uint64)
            words[own] |= np.bitwise_or.reduce(held, axis=1)
    return words


def unpacked(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids held in ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.intp)
    ends = np.cumsum(COUNTS[chosen])
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for k, width in enumerate(WIDTHS):
        own = np.flatnonzero(chosen == k)
        if len(own):
            places = np.arange(COUNTS[k])
            held = words[own, None] >> (places * width).astype(np.uint64)
            out[(ends[own] - COUNTS[k])[:, None] + places] = held & np.uint64((1 << width) - 1)
    return out[:n].astype("<u4")


# ---------------------------------------------------------------- encoding

# Where the vocabulary always cuts a word, for small letters up to U+017F.
PARTS = "'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ſ]+|[0-9²³¹¼-¾]|[^\t-\r \u0085\u00a00-9a-z²³¹¼-¾ªµºß-öø-ſ]+"
# Words with other letters, with the one that has no small letter of its own, or with what may be a special token.
UNCUT = r"[^\x00-\x{17f}]|\x{130}|<\|"
BEYOND_LATIN = re.compile(r"[^\x00-\u017f]|\u0130|<\|")


def cut_parts(words: pa.Array) -> pa.Array:
    """Lists of the parts of each word that are encoded alone; some words are left whole."""
    small = pc.utf8_lower(words)
    for blank in "\u0085\u00a0":
        small = pc.replace_substring(small, blank, " ")
    parted = pc.replace_substring_regex(small, PARTS, r"\0 ")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(words, UNCUT), words, parted))


class WordIds(dict):
    """Maps a part of a word to its ids, packed as little-endian 32-bit integers.

    The vocabulary never joins text across white space, nor letters with digits
    or signs, so a text's ids are those of its words, and a word's those of its
    parts. Parts come back much more often than words, and the tokenizer sees
    each only once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Arrow splits the texts and numbers their words and
        those words' parts, so that only different parts are looked up here."""
        in_text = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = in_text.flatten().dictionary_encode()
        in_word = cut_parts(words.dictionary)
        numbered = in_word.flatten().dictionary_encode()
        parts = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        new = [part for part in parts if part not in self]
        self._encode_parts(new)
        held = list(map(self.__getitem__, parts))
        for part in new:
            if len(part) > 100:
                del self[part]
        ids, sizes = np.frombuffer(b"".join(held), "<u4"), np.fromiter(map(len, held), np.int64, len(held)) // 4
        ids, sizes = laid_out(ids, sizes, numbered.indices.to_numpy(), np.diff(in_word.offsets.to_numpy()))
        ids, sizes = laid_out(ids, sizes, words.indices.to_numpy(), np.diff(in_text.offsets.to_numpy()))
        together, bounds = ids.tobytes(), np.cumsum([0, *(4 * sizes)]).tolist()
        return [together[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_parts(self, parts: list[str]) -> None:
        """Encode many parts as one text, which costs half as much as one by one;
        the ids that end a part tell where to cut."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        whole = [part for part in parts if not part or BEYOND_LATIN.search(part)]
        for part, coded in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self[part] = np.array(coded.ids, "<u4").tobytes()
        plain = list(set(parts).difference(whole))
        for i in range(0, len(plain), 1000):
            some = plain[i:i + 1000]
            [coded] = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4")
            ends = (np.flatnonzero(self.ends_part[ids]) * 4 + 4).tolist()
            packed = ids.tobytes()
            self.update(zip(some, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))


def laid_out(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray, n_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of wholes, of ``n_pieces`` pieces each, end to end, and how many each has.

    ``which`` numbers the pieces; piece k has ``sizes[k]`` of the given ``ids``."""
    starts = (np.cumsum(sizes) - sizes).astype(np.int32)
    sizes, laid = sizes.astype(np.int32), [np.empty(0, "<u4")]
    for i in range(0, len(which), 1 << 14):
        piece = which[i:i + (1 << 14)]
        size = sizes[piece]
        ends = np.cumsum(size, dtype=np.int32)
        laid.append(ids[np.repeat(starts[piece] - ends + size, size) + np.arange(ends[-1], dtype=np.int32)])
    ends = np.concatenate([[0], np.cumsum(sizes[which], dtype=np.int64)])
    return np.concatenate(laid), np.diff(ends[np.cumsum([0, *n_pieces])])


def encoded(batches: Iterator[pa.RecordBatch], words: WordIds) -> Iterator[tuple[int | None, bytes]]:
    """Each document's number and ids."""
    for piece in small_batches(batches, "text", SLICE_BYTES):
        yield from zip(piece.column("doc_id").to_pylist(), words.encode(piece.column("text")))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """Built once for each worker process, which runs many tasks."""
    return WordIds(definition)


# ---------------------------------------------------------------- files

def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenFile:
    """A file being written; ``add`` takes one document's ids after the other."""

    def __init__(self, uri: str):
        self.uri = uri
        system, path = opened(uri)
        self.out = system.open_output_stream(path)
        self.out.write(MARK)
        self.waiting, self.n_waiting = [], 0
        self.blocks, self.doc_ids, self.starts = [0], [], [0]

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(ids) // 4)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for i in range(0, n, BLOCK_IDS):
            words = packed(ids[i:min(i + BLOCK_IDS, n)])
            self.out.write(words.astype("<u8").tobytes())
            self.blocks.append(self.blocks[-1] + len(words))
        self.waiting, self.n_waiting = [ids[n:].tobytes()], len(ids) - n

    def full(self) -> bool:
        return self.starts[-1] >= FILE_IDS or len(self.doc_ids) >= FILE_DOCUMENTS

    def close(self) -> tuple[str, int, int]:
        """Write the rest and the tail; returns the path and both counts."""
        self._write(self.n_waiting)
        counts = [len(self.doc_ids), len(self.blocks) - 1, self.starts[-1]]
        for part in (self.blocks, self.doc_ids, self.starts, counts):
            self.out.write(np.array(part, "<i8").tobytes())
        self.out.write(MARK)
        self.out.close()
        return self.uri, counts[0], counts[2]


class StoredTokens:
    """A finished file; decodes only the blocks that are asked for."""

    def __init__(self, uri: str):
        system, path = opened(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(32, size - 32)
        if tail[24:] != MARK or self.file.read_at(8, 0) != MARK:
            raise ValueError(f"{uri} is no token file")
        docs, blocks, self.n_ids = np.frombuffer(tail[:24], "<i8").tolist()
        index = np.frombuffer(self.file.read_at(8 * (2 * docs + blocks + 2), size - 32 - 8 * (2 * docs + blocks + 2)), "<i8")
        self.blocks, self.doc_ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + docs])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        if start == end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        a, b = self.blocks[[first, last + 1]].tolist()
        words = np.frombuffer(self.file.read_at(8 * (b - a), 8 + 8 * a), "<u8")
        parts = [unpacked(words[self.blocks[k] - a:self.blocks[k + 1] - a], min(BLOCK_IDS, self.n_ids - k * BLOCK_IDS))
                 for k in range(first, last + 1)]
        return np.concatenate(parts)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]


# ---------------------------------------------------------------- in Spark

def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end: int = END,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode ``docs`` into files under ``folder``, in ascending order of ``doc_id``.

    Returns the stored list of the files, in that order by ``part`` and ``place``.
    ``vocabulary`` is the path of a tokenizer definition that cuts text at white
    space; by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end_bytes = np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = word_ids(definition.value), TaskContext.get()
        part, file, done = task.partitionId(), None, []
        for number, ids in encoded(batches, words):
            if file is None:
                system, path = opened(f"{folder}/tokens")
                system.create_dir(path)
                name = f"part-{part:06d}-{task.taskAttemptId()}-{len(done):04d}.tokens"
                file = TokenFile(f"{folder}/tokens/{name}")
            file.add(number, ids + end_bytes)
            if file.full():
                done.append(file.close())
                file = None
        if file is not None:
            done.append(file.close())
        paths, n_docs, n_ids = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(done), pa.int32()), pa.array(range(len(done)), pa.int32()),
             pa.array(paths, pa.string()), pa.array(n_docs, pa.int64()), pa.array(n_ids, pa.int64())],
            ["part", "place", "path", "n_documents", "n_ids"])

    # The texts move, not the ids: finding the ranges reads the rows once more, which must not encode them twice.
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = ordered.mapInArrow(write, "part int, place int, path string, n_documents long, n_ids long")
    return write_stage(files, f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it) and ``ids``, packed as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                file, at = StoredTokens(uri), 0
                while at < len(file.doc_ids):
                    # About a million ids at once, or one longer document.
                    to = max(int(np.searchsorted(file.starts, file.starts[at] + (1 << 20), "right")) - 1, at + 1)
                    starts = file.starts[at:to + 1]
                    ids = file.ids(int(starts[0]), int(starts[-1])).tobytes()
                    offsets = (4 * (starts - starts[0])).tolist()
                    numbers = file.doc_ids[at:to]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers, pa.int64(), mask=numbers == NO_ID), pa.array(starts[:-1] + before, pa.int64()),
                         pa.array([ids[a:b] for a, b in zip(offsets, offsets[1:])], pa.binary())],
                        ["doc_id", "start", "ids"])
                    at = to

    # One row per file, so the running sum is short however many documents there are.
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, ids binary")


def checksummed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array([len(i) // 4 for i in ids], pa.int64()),
             pa.array(map(zlib.crc32, ids), pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each
    document's place, length and checksum as the files have them."""
    files = write_token_files(documents(spark, root), run_folder(spark, "token-files"))
    return read_token_files(files).mapInArrow(checksummed, "doc_id long, start long, n_tokens long, ids_crc32 long")
