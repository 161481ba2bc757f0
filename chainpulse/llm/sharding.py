"""Cut a table into shards of bounded size by extendible hashing.

A shard is a run of leading bits of the rows' hashes. All rows start in one
shard; whoever exceeds the byte limit is split on its next bit, and only that
one, until all fit. No split is carried out row by row: the bytes are summed
once per short hash prefix, and the directory follows from those sums.

Odd rows: a null text has no bytes; equal rows stay together, so copies of one
row, or a single row, may exceed the limit on their own; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, stored

SHARD_BYTES = 128 << 20
MORE_BITS = 8
MOST_BITS = 60


def shard_directory(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """From rows of ``hash`` and ``bytes``: one row per hash prefix (``bits``
    long, ``leaf`` its value) with its ``shard`` and that shard's size."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, (total // limit).bit_length() + 3)
    leaves = None
    wide = rows
    while True:
        sums = (wide.groupBy(F.shiftrightunsigned("hash", 64 - depth).alias("leaf"))
                .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"),
                     (F.min("hash") != F.max("hash")).alias("divisible")))
        sums = stored(sums.withColumn("bits", F.lit(depth)), "shard-sizes")
        large = (F.col("bytes") > limit) & F.col("divisible")
        if depth >= MOST_BITS:
            large = F.lit(False)
        leaves = sums.where(~large) if leaves is None else leaves.unionByName(sums.where(~large))
        rest = sums.where(large).select(F.col("leaf").alias("large"))
        if rest.isEmpty():
            break
        wide = wide.join(rest, F.shiftrightunsigned("hash", 64 - depth) == rest["large"], "left_semi")
        depth += MORE_BITS
    above = leaves.select("leaf", "bits", "bytes", F.explode(F.sequence(F.lit(0), "bits")).alias("depth")).withColumn(
        "node", F.expr("shiftrightunsigned(leaf, bits - depth)"))
    nodes = above.groupBy("depth", "node").agg(F.sum("bytes").alias("shard_bytes"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == F.col("bits"))
    found = (above.join(nodes, ["depth", "node"]).where(fits).groupBy("bits", "leaf")
             .agg(F.min(F.struct("depth", "node", "shard_bytes")).alias("at")))
    name = F.when(F.col("at.depth") == 0, "").otherwise(F.expr("lpad(bin(at.node), at.depth, '0')"))
    return found.select("bits", "leaf", name.alias("shard"), "at.shard_bytes")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, text: str = "text") -> DataFrame:
    """Every input column under ``row``, with ``n_bytes``, ``shard`` (its hash
    bits; empty while one shard holds everything) and ``shard_bytes``."""
    sized = docs.select(F.struct("*").alias("row"), F.xxhash64(*docs.columns).alias("hash"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    directory = stored(shard_directory(stored(sized.select("hash", F.col("n_bytes").alias("bytes")), "shard-rows"), limit),
                       "shard-directory")
    # One length in general, and a few more where heavy prefixes had to grow.
    lengths = [r.bits for r in directory.select("bits").distinct().collect()] or [1]
    placed = sized.withColumn("bits", F.explode(F.array(*map(F.lit, lengths)))).withColumn(
        "leaf", F.expr("shiftrightunsigned(hash, 64 - bits)"))
    return placed.join(directory, ["bits", "leaf"]).select("row", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write one folder per shard."""
    placed = assign_shards(docs, limit)
    (placed.select("row.*", F.concat(F.lit("s"), "shard").alias("shard")).repartition("shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(documents(spark, root).select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "shard", "shard_bytes")
