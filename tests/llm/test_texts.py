"""Text operators against brute force, on small rows built here. All texts,
addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainpulse.llm import (bpe, decontamination, language_id, ngram_join, pii, quality_classifier, quality_rules,
                            sharding, suffix_dedup, url_filters)
from chainpulse.llm.common import CLEAN_UP, stored

DRAW = random.Random(7)
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ban", "dor", "fel", "gin", "s", "", "ß")]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


LONG = prose(3000)
PASSAGE = prose(40)
ODD = [None, "", " \n\t", "one", "one", LONG, LONG, LONG + " end", "a b c " * 60]


def test_quality_measures_match_brute_force(documents):
    texts = [*ODD, "x # y\nx # y\n\n z|", prose(200)]
    found = {r.row.doc_id: r for r in quality_rules.measure(documents(*texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 900 else None
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].n_dup_lines == len(lines) - len(set(lines))
        assert covered is None or found[i].n_repeat_words == len(covered)


def test_windows_with_close_hashes_are_no_repeats(documents):
    # The hashes of the first and last three words differ by less than the word count.
    text = " ".join(["11270997 b c", *(f"x{i}" for i in range(99_994)), "31463813 b c"])
    assert quality_rules.measure(documents(text)).first().n_repeat_words == 0


def test_failing_host_loses_its_good_documents(spark):
    rows = [(i, prose(80) if i % 50 == 0 else "short", "bad") for i in range(400)]
    rows += [(1000 + i, prose(80), None if i % 2 else "good") for i in range(400)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(1000, 1400))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 50)])
def test_near_copies_match_brute_force(documents, width, percent):
    base = [prose(60) for _ in range(4)]
    edited = []
    for text in base * 6:
        words = text.split()
        words[DRAW.randrange(60)] = "new"
        edited.append(" ".join(words))
    texts = [*ODD, *base, *edited, *(PASSAGE + " " + prose(30) for _ in range(12))]

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    sets, parent = list(map(grams, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(documents(*texts), width, percent).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_near_copies_too_far_apart_are_not_all_compared(documents, monkeypatch):
    words, compared, compare = prose(150).split(), [], ngram_join.compare

    def counted(pairs, *options):
        compared.append(pairs.count())
        return compare(pairs, *options)

    # Each copy has four words of its own, so no two texts share nine tenths of their n-grams.
    copies = [" ".join(f"w{k}" if j % 37 == k % 37 and j > 36 else w for j, w in enumerate(words)) for k in range(80)]
    monkeypatch.setattr(ngram_join, "compare", counted)
    found = ngram_join.near_copies(documents(*copies), 3, 90).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) <= 4 * len(copies)


def test_unlike_texts_are_told_apart_without_their_whole_sets(documents, monkeypatch):
    words, compared, compare = [f"word{k}" for k in range(150)], [], ngram_join.compare

    def counted(pairs, *options):
        compared.append(pairs.count())
        return compare(pairs, *options)

    # The last two texts differ in one word and link; all others have four words of their own.
    copies = [" ".join(f"w{k}" if j % 37 == k % 37 and j > 36 else w for j, w in enumerate(words)) for k in range(40)]
    copies += [" ".join(words), " ".join([*words[:-1], "last"])]
    monkeypatch.setattr(ngram_join, "compare", counted)
    found = {r.doc_id: r.component_id for r in ngram_join.near_copies(documents(*copies), 3, 90).collect()}
    assert found == {**{i: i for i in range(41)}, 41: 40}
    assert sum(compared) <= 4


def test_sketches_never_make_sets_differ_more_than_they_do():
    draw = np.random.default_rng(5)
    for size, more in [(1, 0), (1, 40), (30, 3), (300, 20), (300, 900), (5000, 10)]:
        common = draw.integers(0, 1 << 63, size, np.uint64)
        a, b = (np.unique(np.concatenate([common, draw.integers(0, 1 << 63, n, np.uint64)])) for n in (more, more // 2))
        assert ngram_join.least_difference(ngram_join.sketch(a), ngram_join.sketch(b)) <= len(np.setxor1d(a, b))
    assert ngram_join.least_difference(ngram_join.sketch(a), ngram_join.sketch(a)) == 0


def test_one_of_each_copy_stays_with_its_columns(documents):
    docs = documents(PASSAGE, "other words", PASSAGE, None, None)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 3, 4}


def test_benchmark_passages_are_found_and_cut(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 50)
    items = spark.createDataFrame([("a", PASSAGE), ("a", PASSAGE), ("b", "tiny item here"), ("c", None), ("d", "")],
                                  "item_id string, text string")
    docs = documents(*ODD, f"Before, {PASSAGE.capitalize()}! after", "so a tiny, ITEM here.", " ".join(PASSAGE.split()[:9]))
    found = {r.row.doc_id: (r["items"], r.hits) for r in decontamination.find_hits(docs, items).collect()}
    hit = {9: (["a"], [1, 41]), 10: (["b"], [2, 5])}
    assert {i: v for i, v in found.items() if v[1]} == hit
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}.isdisjoint(hit)
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, items).collect()}
    assert cut[10] == "so a ." and cut[0] is None and cut[5] == LONG


def test_personal_data_and_its_second_mention(documents):
    text = "Call +1 (974) 555-3436 or (974) 555-3436, card 4111 1111 1111 1111 not 4111 1111 1111 1112, 10.0.0.1 not 10.0.0.999"
    docs = documents(*ODD, text, *["12 calls to +1 (974) 555-3436, 7 from 10.2.3.4, 3 again to +1 (974) 555-3436 on day 9"] * 30)
    rows = {r.row.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert [s.split(":")[0] for s in rows[9].base] == ["phone", "card", "ip"]
    assert len(rows[9].spans) == 4 and "555" not in rows[9].masked and "1112" in rows[9].masked
    assert rows[0].masked is None and not rows[5].spans
    assert pii.mask_personal_data(docs).columns == docs.columns


def test_every_later_mention_is_masked_however_common(documents):
    short = "(974) 555-3436"
    many = f"Call +1 {short}" + f" or {short}, please" * 30
    docs = documents(many, *[f"Call +1 {short} now, or {short}"] * 300, *["Call +1 (974) 555-3437, then +1 (974) 555-3437"] * 55)
    rows = pii.find_personal_data(docs).collect()
    assert not any("555" in r.masked for r in rows)
    assert {len(r.spans) for r in rows if r.row.doc_id == 0} == {31}


def test_mentions_are_found_after_many_texts_without_repeats(documents):
    docs = documents(*["Call +1 (974) 555-3437", "order (974) 555-3438"] * 3000, "Call +1 (974) 555-3436 or (974) 555-3436")
    assert pii.find_personal_data(docs).where("row.doc_id = 6000").first().masked == "Call [PHONE] or [PHONE]"
    model = pii.fit(documents(*["no numbers"] * 6000, "from 10.2.3.4"))
    assert model.shapes["5."].argmax() == pii.KINDS.index("ip")


def test_free_tokens_with_one_number_share_a_label(documents):
    # Made-up numbers. Brackets tell a phone number; dots mostly don't, unless the same number has brackets elsewhere.
    known = [f"Call +1 (974) 555-{k} or (974) 555-{k} or (974) 555-{k}, also 974.555.{k}" for k in range(1000, 1040)]
    dotted = [f"part 974.556.{k} is new" for k in range(1000, 1060)]
    docs = documents(*known, *dotted, "Ring (974) 557-3499 today; we say it again: 974.557.3499", "part 974.557.3499 is new")
    model = pii.fit(docs)
    assert model.free["10."].argmax() == pii.OTHER
    found = {r.row.doc_id: r.masked for r in pii.find_personal_data(docs, model=model).collect()}
    assert found[100] == "Ring [PHONE] today; we say it again: [PHONE]"
    assert [found[i] for i in range(40, 100)] == dotted and found[101] == "part 974.557.3499 is new"


def test_messages_settle_on_the_exact_shares_of_a_tree():
    model = pii.SkipChain(Counter({("chain", 3, 4): 9, ("chain", 4, 4): 30, ("chain", 1, 3): 5}))
    model.skip = 3.0
    own = np.random.default_rng(5).random((4, 5))
    weight = np.einsum("a,b,c,d,ab,bc,cd->abcd", *own, *[model.chain] * 3)
    exact = [weight.sum(tuple(k for k in range(4) if k != i)).argmax() for i in range(4)]
    assert model.labels(own, {}).tolist() == exact


def test_names_of_addresses_are_masked_too(documents):
    docs = documents("Write to john.smith@example.org. Ask John.Smith, (john.smith) or @john.smith; not john.smithson.",
                     "bob7@example.org or bob7, al@example.org: al's; also", "björn@example.org, Björn", "a@example.org has a dog",
                     "john.smith alone")
    assert [r.masked for r in pii.find_personal_data(docs).orderBy("row.doc_id").collect()] == [
        "Write to [EMAIL]. Ask [EMAIL], ([EMAIL]) or @[EMAIL]; not john.smithson.",
        "[EMAIL] or [EMAIL], [EMAIL]: [EMAIL]'s; also", "bjö[EMAIL], [EMAIL]", "[EMAIL] has a dog", "john.smith alone"]


def test_encoding_equals_the_tokenizer_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    signs = list("aabtheé 's\n\t1_<|>中😀") + ["<|endoftext|>", "the", "  ", " "]
    texts = [*ODD, "ab" * 3000, *("".join(DRAW.choices(signs, k=40)) for _ in range(200))]
    for r in bpe.encode_and_decode(documents(*texts), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.row.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.row.text or "")


def test_repeated_passages_match_brute_force(documents):
    texts = [*ODD, PASSAGE, "x" + PASSAGE + "y", "é" * 80, "zé" + "é" * 60, PASSAGE[:49], PASSAGE[5:60] + PASSAGE[:55]]
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        expected[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
        seen.update(own)
    found = suffix_dedup.remove_repeats(documents(*texts)).collect()
    assert {r.row.doc_id: bytes(r.kept) for r in found} == expected


@pytest.mark.parametrize("signs,length", [("ab", 3000), ("a", 300), ("abcdefgh", 5000)])
def test_sorting_finds_the_strings_that_start_in_earlier_documents(signs, length):
    text = bytearray("".join(DRAW.choices(signs, k=length)), "ascii")
    for _ in range(25):  # copies that end in different ways
        a, b = DRAW.randrange(length - 90), DRAW.randrange(length - 90)
        n = DRAW.randrange(10, 90)
        text[a:a + n] = text[b:b + n]
    data = np.frombuffer(bytes(text) + bytes(8), np.uint8)
    starts = np.arange(length - 49)
    docs = np.array([DRAW.randrange(5) for _ in starts])
    first: dict[bytes, int] = {}
    for k in starts:
        first[bytes(text[k:k + 50])] = min(first.get(bytes(text[k:k + 50]), 9), docs[k])
    expected = [k for k in starts if docs[k] > first[bytes(text[k:k + 50])]]
    assert suffix_dedup.repeated_starts(data, starts, docs).tolist() == expected


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    stage = stored(spark.range(1000).repartition(3, "id"), "test-stage")
    for _ in range(50):  # executors remove them shortly after
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before and stage.count() == 1000
    assert spark.conf.get(CLEAN_UP, None) is None


def test_whole_copies_are_named_once_and_short_ones_never(documents):
    docs = documents(PASSAGE, "short", PASSAGE, "short", PASSAGE, None, None)
    assert sorted(map(tuple, suffix_dedup.later_copies(docs.union(docs)).collect())) == [
        (k, len(PASSAGE.encode())) for k in (2, 4)]


def test_pieces_are_sorted_mark_by_mark(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECES", 3)
    text = "".join(DRAW.choices("abcdefgh", k=60))
    read = []

    def batches():
        for mark in range(5):
            for k in range(2):  # a mark's pieces come in two batches
                read.append(mark)
                yield pa.RecordBatch.from_pylist([{"mark": mark, "piece": f"{k}{j}{text}{j}".encode(), "holder": 2 * k + j, "latest": 2 * k + j}
                                                  for j in range(2)])

    parts = suffix_dedup.sort_pieces(batches())
    rows = next(parts).to_pylist()
    assert read == [0, 0, 1]  # the rest isn't held in memory
    rows += [r for part in parts for r in part.to_pylist()]
    # Piece 0 is the first; the next has the text in common with it, the others also a sign beside it.
    assert [(r["holder"], r["inside"]) for r in rows] == [(1, [2, 62]), (2, [1, 63]), (3, [1, 63])] * 5


def test_shards_fit_their_limit_and_hold_every_row(documents):
    docs = documents(*ODD, *(prose(30) for _ in range(300)))
    rows = sharding.assign_shards(docs, 30_000).collect()
    size: dict[str, int] = {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 309 and max(size.values()) <= 30_000 and len(size) > 2
    assert all(size[r.shard] == r.shard_bytes for r in rows)
    assert not any(a != b and b.startswith(a) for a in size for b in size)


def test_urls_follow_rules_then_links(spark):
    rows = [(1, "http://a.org/x", '<a href="http://b.org/">'), (2, "http://b.net/fr/x", ""), (3, "http://c.org", "<a href=//b.net/q>"),
            (4, None, None), (5, "HTTP://WWW.Example.COM/en/?q", ""), (6, "http://example.com/en/z", ""), (7, "no address", "")]
    found = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.row.page_id: (r.rule, r.verdict) for r in found} == {
        1: (None, "allow"), 2: ("net/fr/", "block"), 3: (None, "block"), 4: (None, "allow"),
        5: ("www.example.com/en/", "allow"), 6: ("example.com/en/", "block"), 7: (None, "allow")}


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">') for i in range(13)]
    rows += [(13, "http://h13.org/", "<a href=//b.net/q>"), (14, "http://b.net/fr/x", "")]
    found = url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.row.page_id for r in found if r.verdict == "block"} == set(range(15))


def test_quality_scores_on_held_out_texts(documents, spark):
    texts = [prose(60) if i % 2 else "!!! ".join(DRAW.choices(WORDS, k=60)).upper() for i in range(300)]
    docs = documents(*texts, *ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    scored = {r.row.doc_id: r.score for r in quality_classifier.score_texts(docs, quality_classifier.fit_to_sample(docs, labels)).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and all(0 <= s <= 1 for s in scored.values())
    none = quality_classifier.fit_to_sample(docs, labels.limit(0))
    assert none.score("any") == 0.5


def test_language_from_text_declaration_and_host(spark):
    docs = spark.createDataFrame([(i, "the and with that of this" if i % 2 else "der und mit das von dies", "en" if i % 2 else "de")
                                  for i in range(40)], "doc_id long, text string, lang string")
    rows = [(i, f"http://a.de/{i}", '<html lang="de"><p>und mit der</p>') for i in range(20)]
    rows += [(50, "http://a.de/", None), (51, None, "<p>with the</p>"), (52, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.row.page_id: r.lang for r in language_id.identify(pages, language_id.fit_text_model(docs)).collect()}
    assert len(found) == 23 and found[50] == "de" and found[51] == "en" and found[3] == "de"


def test_empty_tables_give_no_rows(documents, spark):
    none = documents("x").limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (quality_rules.keep_good_documents(none), ngram_join.near_copies(none), pii.find_personal_data(none),
                   decontamination.find_hits(none, items), suffix_dedup.remove_repeats(none), sharding.assign_shards(none)):
        assert result.count() == 0


def test_columns_with_any_name_are_carried_along(documents, spark):
    docs = documents("write to a.b@example.org today", None, "").withColumn("a blank, and: more", F.lit(7))
    model = quality_classifier.fit_to_sample(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (pii.find_personal_data(docs), bpe.encode_and_decode(docs), suffix_dedup.remove_repeats(docs),
                   quality_classifier.score_texts(docs, model)):
        assert [r.row["a blank, and: more"] for r in result.collect()] == [7, 7, 7]


def test_spans_at_one_place_are_listed_by_kind(documents):
    # A made-up address whose name is an IP number.
    [found] = pii.find_personal_data(documents("1.2.3.4@example.com")).collect()
    assert found.base == ["email:0:19", "ip:0:7"]


def test_without_known_languages_pages_have_none(documents, spark):
    pages = spark.createDataFrame([(1, "http://a.de/", '<html lang="de">'), (2, None, None)], "page_id long, url string, html string")
    docs = documents("text")
    for known in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        found = language_id.identify(pages, language_id.fit_text_model(known)).collect()
        assert [(r.lang, r.probability, r.declared) for r in found] == [(None, None, "de"), (None, None, None)]
