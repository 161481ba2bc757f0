"""Token files: packing is exact, ids equal the tokenizer's, and files give every document back."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainpulse.llm import token_files as tf


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**32 - 1)), max_size=300))
def test_packed_ids_come_back(ids):
    words = tf.packed(np.array(ids, "<u4"))
    assert tf.unpacked(words, len(ids)).tolist() == ids


def test_narrow_ids_share_words_and_wide_ones_escape():
    assert len(tf.packed(np.ones(60, "<u4"))) == 1
    assert len(tf.packed(np.full(6, 1 << 19, "<u4"))) == 2
    assert len(tf.packed(np.full(3, 1 << 31, "<u4"))) == 3


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tf.VOCABULARY))
    found.no_padding()
    found.no_truncation()
    return found


TEXTS = ["It's 12,5 km!", None, "", "  \t\n", "a\x0bb\x1cc\x85d", "Σ ΑΣ", "é é x ́y", "漢字 кот İstanbul ǅ",
         "<|endoftext|> in<|startoftext|>side", "'s 'S ''s 're", "wort " * 4000, "x" * 5000]


def test_files_hold_the_tokenizers_ids_in_order(documents, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_IDS", 1000)
    docs = documents(*TEXTS).orderBy("hash", "text")
    files = tf.write_token_files(docs.repartition(3), f"file://{tmp_path}/out")
    got = sorted(tf.read_token_files(files).collect(), key=lambda r: r.doc_id)
    start = 0
    for number, (row, text) in enumerate(zip(got, TEXTS, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, tf.END]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (number, start, ids)
        start += len(ids)
    assert files.agg({"n_ids": "sum"}).first()[0] == start


def test_words_of_known_parts_cost_nothing_more(tokenizer):
    ids = tf.WordIds(tokenizer.to_str())
    words = [f"{a}-{b}{c}" for a in ("one", "Two", "été") for b in ("km", "İ", "kg") for c in range(1000)]
    found = ids.encode(pa.array([" ".join(words), None]))
    assert np.frombuffer(found[0], "<u4").tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    assert found[1] == b"" and len(ids) < 3100  # the 3,000 words with İ are left whole


def test_few_texts_are_encoded_at_once():
    class Sizes(list):
        def encode(self, texts):
            self.append(sum(map(len, texts.to_pylist())))
            return [b""] * len(texts)

    sizes = Sizes()
    batch = pa.RecordBatch.from_pylist([{"doc_id": k, "text": "word " * 20_000} for k in range(60)])
    assert [number for number, _ in tf.encoded(iter([batch]), sizes)] == list(range(60))
    assert sum(sizes) == 6_000_000 and max(sizes) < 1_200_000


def test_one_document_is_read_without_the_others(tmp_path):
    file = tf.TokenFile(f"{tmp_path}/one.tokens")
    texts = [np.arange(n, n + 7 * n, dtype="<u4") for n in (0, 9_000, 1, 20_000)]
    for number, ids in enumerate(texts):
        file.add(number, ids.tobytes())
    file.close()
    stored = tf.StoredTokens(f"{tmp_path}/one.tokens")
    assert len(stored.blocks) > 3
    for k, ids in enumerate(texts):
        assert (stored.ids(int(stored.starts[k]), int(stored.starts[k + 1])) == ids).all()


def test_damaged_files_are_refused(tmp_path):
    (tmp_path / "bad.tokens").write_bytes(b"no tokens here, only made-up text that is long enough")
    with pytest.raises(ValueError, match="no token file"):
        tf.StoredTokens(f"{tmp_path}/bad.tokens")


def test_repeated_and_missing_numbers_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b c"), (-3, None)], "doc_id long, text string")
    files = tf.write_token_files(docs, f"{tmp_path}/odd")
    got = sorted((r.start, r.doc_id, len(r.ids) // 4) for r in tf.read_token_files(files).collect())
    assert got == [(0, None, 3), (3, -3, 1), (4, 5, 2), (6, 5, 2)]
    none = tf.write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert tf.read_token_files(none).count() == 0
