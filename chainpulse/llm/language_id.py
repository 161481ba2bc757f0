"""Identify the language of web pages from all evidence at once.

The text gives a likelihood per language (character trigrams, fitted to
labelled documents). The page's own declaration, its host and the suffix of its
address each shift the odds. How far a declaration can be trusted is counted
over all pages that make it. A host's languages are counted over its pages and
pulled towards those of its suffix, which are pulled towards those of the whole
web: a host with few pages says little, one with many says much.

Only the text likelihoods need Python; every count is a grouped aggregate.

Without labelled documents every language is null.

Odd rows: a page without text, address or declaration is judged by what is
left, in the end by the overall shares; repeated pages count each time; an
empty table gives no rows.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, stored, with_row
from chainpulse.llm.url_filters import host_of
from chainpulse.sources.tables import read_table

BITS = 13
# Labelled documents that the text model is fitted to.
SAMPLE = 4_000
# Neighbouring trigrams repeat each other's evidence; each counts for a part.
TRIGRAM_WEIGHT = 0.2
# Pages that the next wider level weighs in a host's or suffix's shares.
PRIOR_PAGES = 5.0
HIDDEN = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the letters in lower case; everything else parts words."""
    raw = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode(), np.uint8).astype(np.uint32)
    grams = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def visible_text(page: str | None) -> str:
    return markup.unescape(HIDDEN.sub(" ", page or ""))


def fit_text_model(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log share of each trigram in each, from up to ``sample``
    documents whose ``lang`` is known, taken in the order of their ids' hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text or ""), minlength=1 << BITS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                                             ["lang", "gram", "n"])

    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    counts = (known.join(F.broadcast(chosen), "doc_id").select("lang", "text")  # at most ``sample`` ids
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << BITS), 0.5)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[k, own["gram"]] += own["n"]
    return languages, np.log(table / table.sum(1, keepdims=True))


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], url: str = "url", html: str = "html") -> DataFrame:
    """Every input column under ``row``, with ``lang``, its ``probability``, the
    ``declared`` language and ``text_lang``, what the text alone suggests."""
    languages, table = model
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            shares = []
            for page in batch.column("text").to_pylist():
                odds = TRIGRAM_WEIGHT * shared.value[:, trigrams(visible_text(page))].sum(1)
                odds = np.exp(odds - odds.max())
                shares.append((odds / odds.sum()).tolist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "host", "declared")), pa.array(shares, pa.list_(pa.float64()))],
                ["row", "host", "declared", "by_text"])

    declared = F.regexp_extract(F.col(html), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    held = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"),
                        F.lower(F.coalesce(declared, F.lit(""))).alias("declared"), F.col(html).alias("text"))
    if not languages:
        unknown = F.lit(None).cast("string")
        return held.select("row", unknown.alias("lang"), F.lit(None).cast("double").alias("probability"),
                           F.expr("nullif(declared, '')").alias("declared"), unknown.alias("text_lang"))
    seen = stored(held.mapInArrow(read, with_row(held, "host string, declared string, by_text array<double>"))
                  .withColumn("suffix", F.substring_index("host", ".", -1)), "page-languages")

    def totals(name: str, rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col("by_text")[k]) for k in range(len(languages)))).alias(name))

    def pulled(own: str, wider: str) -> Column:
        """Shares of the languages in ``own`` counts, with the wider level's as a prior."""
        n = f"(aggregate({own}, 0D, (a, x) -> a + x) + {PRIOR_PAGES})"
        return F.expr(f"zip_with({own}, {wider}, (x, p) -> (x + {PRIOR_PAGES} * p) / {n})")

    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    overall = totals("n", seen).select(even.alias("even"), "n").select(pulled("n", "even").alias("overall"))
    overall = F.broadcast(overall)  # one row
    suffixes = totals("n", seen, "suffix").crossJoin(overall).select("suffix", pulled("n", "overall").alias("of_suffix"))
    hosts = (totals("n", seen, "suffix", "host").join(suffixes, "suffix")
             .select("host", pulled("n", "of_suffix").alias("of_host")))
    claims = totals("n", seen, "declared").crossJoin(overall).select(
        "declared", "overall", pulled("n", "overall").alias("of_claim"))
    weighed = seen.join(hosts, "host").join(claims, "declared").withColumn("weights", F.expr(
        "transform(by_text, (t, i) -> (t + 1e-12) * of_host[i] * of_claim[i] / overall[i])"))
    names = F.array(*map(F.lit, languages))
    best = lambda c: F.get(names, F.array_position(c, F.array_max(c)).cast("int") - 1)
    return weighed.select("row", best(F.col("weights")).alias("lang"),
                          F.expr("array_max(weights) / aggregate(weights, 0D, (a, x) -> a + x)").alias("probability"),
                          F.expr("nullif(declared, '')").alias("declared"), best(F.col("by_text")).alias("text_lang"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page."""
    found = identify(read_table(spark, root, "pages").select("page_id", "url", "html"),
                     fit_text_model(documents(spark, root)))
    return found.select("row.page_id", "lang", "probability", "declared", "text_lang")
