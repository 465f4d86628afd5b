"""The stages of the corpus pipeline on rows that share an id or have none, with clashing columns, and on no rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_row_counts_by_itself(spark, scratch_dir):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(3000)]
    text = lambda n=80: " ".join(rng.choice(words) for _ in range(n))
    passage, repeated, nameless = text(12), text(), text()
    own = {name: text() for name in ("first", "one", "two", "none", "last")}
    rows = [(7, repeated)] * 3 + [(None, nameless)] * 3 + [(1, own["first"] + passage)]
    rows += [(5, own["one"] + passage), (5, own["two"] + passage), (None, own["none"] + passage), (None, own["last"])]
    clashing = ["kept", "new_key", "toxicity_score", "N_Removed", "left_text", "doc"]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for name in clashing:
        table = table.withColumn(name, F.lit(f"own {name}"))
    table.withColumn("Row_Key", F.lit("own")).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))

    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        path = os.path.join(scratch_dir, str(number))
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    want = [(7, repeated), (None, nameless), (1, own["first"] + passage), (5, own["one"]), (5, own["two"]), (None, own["none"]), (None, own["last"])]
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(want)
    assert docs.columns == ["doc_id", "text", *clashing, corpus_pipeline.ROW]
    assert [tuple(r) for r in docs.select(*clashing).distinct().collect()] == [tuple(f"own {name}" for name in clashing)]

    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch_dir).collect()
    assert Counter(p["doc_id"] for p in pieces if p["start"] == 0) == Counter(doc_id for doc_id, _ in want)
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id bigint, text string, n_chars bigint").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_tasks_need_one_python_process_each(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id bigint, text string").withColumn(corpus_pipeline.ROW, F.col("doc_id"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    plan = lambda stage: stage(spark, docs, scratch_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan(corpus_pipeline.drop_repeated_lines).count("ArrowEvalPython") == 1
    assert "LogicalRDD" not in plan(corpus_pipeline.drop_repeated_passages)  # rows that came from Python
