"""From raw documents to training tokens, in five stored stages.

Each stage reads what the one before kept and writes Parquet to the shared
folder, so a failed run costs one stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainpulse.llm.bpe import tokenized_documents
from chainpulse.llm.common import documents, stored
from chainpulse.llm.decontamination import drop_contaminated
from chainpulse.llm.ngram_join import keep_one_of_each
from chainpulse.llm.pii import mask_personal_data
from chainpulse.llm.quality_rules import keep_good_documents
from chainpulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return tokenized_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", anonymous_documents),
    ("byte-pair encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
