"""Periodic runs against a search through all periods, however the text is appended."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainpulse.llm import periodic_runs as pr


def by_hand(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


REPEATED = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)).map(lambda t: t[0] * t[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(REPEATED, max_size=6).map(lambda parts: sum(parts, [])), st.integers(1, 40))
def test_runs_are_those_of_a_full_search(words, piece):
    catchers = pr.SquareCatchers()
    for i in range(0, len(words), piece):
        catchers.append(np.array(words[i:i + piece], np.int64))
        assert catchers.runs() == by_hand(words[:i + piece])


@pytest.mark.parametrize("period", [1, 2, 3, 64, 1000, 4097])
def test_long_runs(period):
    words = [b"start"] + [b"%d" % (i % period) for i in range(200_000)] + [b"end"]
    assert pr.periodic_runs(words) == [(1, 200_000, period)]


def test_documents_keep_the_first_period(documents):
    texts = ["buy now " * 5 + "or later", None, "", "a a a a a", "a a a a a a", "no break  no\tbreak", "A a A a A a A a"]
    docs = documents(*texts).withColumnRenamed("source", "runs").withColumn("a blank", pr.F.lit(1))
    rows = {r.row.doc_id: r for r in pr.collapse_runs(docs).collect()}
    assert [tuple(run) for run in rows[0].runs] == [(0, 10, 2)]
    assert [rows[i].collapsed for i in range(len(texts))] == [
        "buy now or later", "", "", "a a a a a", "a", "no break no break", "A a"]
    assert rows[0].row.runs == "host" and rows[0].row["a blank"] == 1
    assert pr.collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_periods(documents):
    # Seven periods of one word, then eight of two, then eight of one.
    text = "x " * 7 + "y " + "p q " * 8 + "z " * 8
    rows = {r.doc_id: r for r in pr.run_digests(documents(text, "one")).collect()}
    assert rows[0][1:6] == (3, 8, 16, 2, 8000)
    assert rows[0].runs_sha256 == sha256(b"0,7,1\n8,16,2\n24,8,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == sha256(b"x y p q z").hexdigest()
    assert rows[1][1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == sha256(b"").hexdigest()
