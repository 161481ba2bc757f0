"""Quality rules on whole texts, with a second opinion from the document's host.

Each text is measured and held against fixed rules. Failures are then counted
per host (``source``), and every host's failure rate is pulled towards the
corpus rate by a beta prior fitted to all hosts, so a host with three bad pages
is not condemned on them while one with thousands is judged on its own record.
A host whose shrunk rate is above the limit loses all of its documents.

Everything is a column expression or a grouped aggregate. Words are counted
inside each row with array functions, so no text and no word is shuffled.

Odd rows: a null or empty text has no words and fails; a null host is a host of
its own; repeated rows are measured one by one; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.9

SYMBOLS = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every input column under ``row``, with the measures of its text beside it.

    A three-word window becomes its 64-bit hash and its place. Sorting these
    pairs brings equal windows together; the words they cover are then counted
    by walking their places in order.
    """
    held = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Every separator cuts once, so the pieces also tell how many there are.
    cut = held.withColumn("pieces", F.expr(r"split(text, '[\\x20\\x09-\\x0D]')"))
    hashed = cut.select(
        "row", "text",
        (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        F.expr("transform(filter(pieces, w -> w != ''), w -> xxhash64(w))").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    windows = hashed.withColumn("windows", F.expr(
        "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> "
        "struct(xxhash64(w, words[i + 1], words[i + 2]) AS hash, i AS place)))"))
    repeated = windows.withColumn("places", F.expr(
        "sort_array(transform(filter(windows, (x, i) -> get(windows, i + 1).hash = x.hash "
        "OR get(windows, i - 1).hash = x.hash), x -> x.place))"))
    covered = F.expr("aggregate(places, struct(0 AS n, -3 AS before), (a, i) -> "
                     "struct(a.n + least(3, i - a.before) AS n, i AS before), a -> cast(a.n AS long))")
    size = lambda c: F.size(c).cast("long")
    # Generated columns are computed once: a later filter on them can't be moved
    # below the steps above, where it would repeat those for every word.
    return repeated.select("row", F.inline(F.array(F.struct(
        size("words").alias("n_words"),
        "word_chars",
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (size("lines") - size(F.array_distinct("lines"))).alias("n_dup_lines"),
        covered.alias("n_repeat_words")))))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def host_verdicts(judged: DataFrame, limit: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per ``host``: its shrunk failure rate and whether it is rejected.

    The prior's mean is the corpus failure rate. Its strength comes from how
    far the hosts' rates spread (method of moments): hosts that agree make a
    strong prior, hosts that differ a weak one.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    prior = (hosts.agg((F.sum("k") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"))
             .select("mean", F.greatest(F.lit(1.0), F.coalesce(
                 F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("spread")) - 1,
                 F.lit(1.0))).alias("strength")))
    return (hosts.crossJoin(F.broadcast(prior))  # the prior is one row
            .select("host", ((F.col("k") + F.col("mean") * F.col("strength"))
                             / (F.col("n") + F.col("strength"))).alias("host_rate"))
            .withColumn("host_rejected", F.col("host_rate") > limit))


def judge(measured: DataFrame, host: str = "source", limit: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to measured rows."""
    judged = measured.withColumns({"base_failed": base_failed(), "host": F.col(f"row.{host}")})
    verdicts = host_verdicts(judged.select("host", F.col("base_failed").alias("failed")), limit)
    verdicts = verdicts.withColumnRenamed("host", "of_host")
    return (judged.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("host", "of_host")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured = measure(documents(spark, root)).select(
        F.struct("row.doc_id", "row.source").alias("row"), *MEASURES)
    return judge(stored(measured, "quality-measures")).select(
        "row.doc_id", *MEASURES, "base_failed", "kept", "host_rate")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass both their own rules and their host's record."""
    return judge(measure(docs)).where("kept").select("row.*")
