"""Byte-pair encoding without replaying merges, and decoding by offsets.

A text is cut into words by the tokenizer's own pattern. In each word an
Aho-Corasick automaton finds the longest vocabulary entry starting at every
byte. The encoder takes the longest one that may follow the token before it,
and steps back when none may. Whether two tokens may stand side by side is a
property of the pair alone, so the answers fill a table; no byte offset is left
twice, so the time is linear in the word. The result is exactly what applying
the merges in order gives.

Decoding copies slices of one byte string that holds all tokens end to end.

Odd rows: a null text is encoded like an empty one, to no tokens; the strings
of special tokens inside a text become those tokens; repeated rows are encoded
one by one; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, with_row

VOCABULARY = "byte_bpe_50k.json"
# Encoded words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
NEVER = 1 << 40


def word_pattern(letters: str, digits: str, space: str) -> str:
    """How byte-level vocabularies cut text: contractions, letters, digits, the
    rest and white space, of which the last blank goes with the next word."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
# The same up to U+024F, where the classes are short enough to spell out; most text needs no more.
LATIN_WORDS = re.compile(word_pattern("A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"))
BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def cut_words(text: str) -> list[str]:
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs(dict):
    """Maps a word to its token ids, packed as little-endian 32-bit integers;
    words not seen before are encoded when looked up."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only plain byte-level vocabularies without a normalizer are supported")
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        spelled = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self.merged[pair] = rank
            self.halves.setdefault(vocabulary[a + b], pair)
        self.rank = {token: self.merged[pair] for token, pair in self.halves.items()}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        # A token can only appear if its own bytes encode to it.
        self.ids = {text: i for i, text in spelled.items()
                    if len(text) == 1 or i in self.halves and self._apart(*self.halves[i], self.rank[i])}
        self.packed = {text: i.to_bytes(4, "little") for text, i in self.ids.items()}
        self.shorter: dict[bytes, bytes | None] = {}
        self.reach = max(map(len, self.ids))
        self.longest = ahocorasick.Automaton()
        for text in self.ids:
            self.longest.add_word(text.decode("latin-1"), text)
        self.longest.make_automaton()
        spelled |= {i: content.encode() for content, i in self.special.items()}
        texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """Would merging leave ``a`` and ``b`` side by side, up to rank ``before``?

        Undo the later of the two tokens' last merges, again and again. At each
        step the pieces touching the border must not have a merge that was due
        earlier than the one undone; of equal merges the left one comes first.
        """
        while self.merged.get((a, b), NEVER) >= before:
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a == rank_b == -1:
                return True
            if rank_a > rank_b:
                a, before = self.halves[a][1], rank_a
            else:
                b, before = self.halves[b][0], rank_b + 1
        return False

    def _fits(self, a: bytes, b: bytes) -> bool:
        fits = self.pairs[a, b] = self._apart(self.ids[a], self.ids[b])
        return fits

    def _prefix(self, token: bytes) -> bytes | None:
        """The longest token that ``token`` begins with, apart from itself."""
        if token not in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
        return self.shorter[token]

    def __missing__(self, word: str) -> bytes:
        data = word.encode().decode("latin-1")
        pairs, fits = self.pairs, self._fits
        # Longest tokens one after the other; where all neighbours fit, that is the answer.
        taken = [token for _, token in self.longest.iter_long(data)]
        if not all(pairs[p] if p in pairs else fits(*p) for p in pairwise(taken)):
            taken = self._step_back(data)
        packed = b"".join(map(self.packed.__getitem__, taken))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.pairs.clear()
        if len(data) < 100:
            self[word] = packed
        return packed

    def _step_back(self, data: str) -> list[bytes]:
        """The tokens of a word, giving way to shorter ones where two don't fit."""
        pairs, fits, reach = self.pairs, self._fits, self.reach
        taken: list[bytes] = []
        at, dead = 0, set()
        token = next(self.longest.iter_long(data[:reach]))[1]
        while at < len(data):
            while token and (at + len(token) in dead or taken and not (
                    pairs[p] if (p := (taken[-1], token)) in pairs else fits(*p))):
                token = self._prefix(token)
            if token:
                taken.append(token)
                at += len(token)
                token = next(self.longest.iter_long(data[at:at + reach]), (0, None))[1]
            else:
                dead.add(at)
                token = taken.pop()
                at -= len(token)
        return taken

    def encode(self, text: str) -> bytes:
        parts = self.cut_special.split(text) if self.cut_special else [text]
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if k % 2
            else b"".join(map(self.__getitem__, cut_words(part)))
            for k, part in enumerate(parts))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        out = []
        for i in range(0, len(ids), 1 << 18):
            starts = self.offsets[ids[i:i + (1 << 18)]]
            sizes = self.offsets[ids[i:i + (1 << 18)] + 1] - starts
            ends = np.cumsum(sizes)
            where = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
            out.append(self.letters[where].tobytes())
        return b"".join(out).decode(errors="replace")


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """Built once for each worker process, which runs many tasks."""
    return BytePairs(definition)


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Every input column under ``row``, with ``ids`` (packed as little-endian
    32-bit integers) and ``decoded``, the text read back from them.

    ``vocabulary`` is the path of a tokenizer definition; by default the
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in small_batches(batches, "text"):
            ids = [pairs.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())],
                ["row", "ids", "decoded"])

    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return held.mapInArrow(encode, with_row(held, "ids binary, decoded string"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and round trip for every document."""
    coded = encode_and_decode(documents(spark, root).select("doc_id", "text"))
    return coded.select(
        "row.doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the token count, the ids and whether they decode to the text."""
    coded = encode_and_decode(docs)
    return coded.select("row.doc_id", "row.source", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
                        "ids", (F.coalesce("row.text", F.lit("")) == F.col("decoded")).alias("round_trip"))
