"""The whole corpus pipeline on a small table. All texts, addresses and numbers are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chainpulse.llm.bpe import VOCABULARY


def test_each_stage_acts_on_what_the_one_before_kept(spark, documents, tmp_path):
    draw = random.Random(11)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "so") for b in ("ban", "dor", "fel", "gin", "per", "ulk")]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    first, leaked = prose(120), prose(30)
    texts = [first, first + " more", prose(70) + " " + leaked, "too short", None, prose(80) + " mail a.b@example.org", prose(90)]
    docs = documents(*texts).withColumn("source", F.concat(F.lit("host"), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [0, 5, 6]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    kept = {0: first, 5: texts[5].replace("a.b@example.org", "[EMAIL]"), 6: texts[6]}
    for i, text in kept.items():
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
