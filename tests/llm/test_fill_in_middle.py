"""Fill-in-the-middle: cuts fall between units, and every text comes back."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from chainpulse.llm import fill_in_middle as fm

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")
PIECES = st.sampled_from(["a", "Zebra", " ", "\n", "é", "漢", "😀", ".", "x" * 3000, "漢" * 1500, "a b " * 700])


@given(st.lists(PIECES, max_size=12).map("".join), st.data())
def test_blocks_find_every_cut(text, data):
    units = UNITS.findall(text)
    blocks = fm.TextBlocks(text.encode())
    assert (blocks.n_units, blocks.n_points) == (len(units), len(text))
    k = data.draw(st.integers(0, len(units)))
    before = "".join(units[:k])
    assert blocks.cut(k) == (len(before.encode()), len(before))


def by_hand(number: int, text: str | None) -> tuple:
    text, digest = text or "", sha256(f"1:{number}".encode()).hexdigest()
    units, draws = UNITS.findall(text), [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_their_numbers_and_restored(documents):
    texts = [None, "", "one <M> mark", "word", "<", "<P", "é ü 漢字 <>", "\n\n", *(f"Text {i}, made of {i * i} words." for i in range(90))]
    docs = documents(*texts).withColumnRenamed("source", "output").withColumn("a blank", fm.F.lit(1))
    rows = fm.fill_in_middle(docs).select("*", fm.restored_text().alias("restored")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.row.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.row.doc_id, text)
        assert r.restored == (text or "") and r.row["a blank"] == 1 and r.row.output == "host"
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_seed_and_empty_tables(documents):
    docs = documents(*["some words to cut"] * 50)
    first, second = ([(r.row.doc_id, r.form, r.output) for r in fm.fill_in_middle(docs, seed, 0, 0).collect()] for seed in (1, 2))
    assert {form for _, form, _ in first} == {"psm"} and sorted(first) != sorted(second)
    assert fm.fill_in_middle(docs.limit(0)).count() == 0
