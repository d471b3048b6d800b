"""The whole corpus pipeline on stored documents with odd rows among them."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    long = " ".join(f"word{i}" for i in range(60_000))
    # Rows made up for the test: no text, empty, blank and very long texts, and a copy of a stored one.
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, " \n "), (10**6 + 3, long)], "doc_id long, text string")
    copy = stored.orderBy(F.desc("n_chars")).limit(1).withColumn("doc_id", F.lit(10**6 + 4).cast("long"))
    docs = stored.unionByName(odd, allowMissingColumns=True).unionByName(copy)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert kept and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert 10**6 + 4 not in kept  # the stored text that it copies has a smaller id
    sequences, documents = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
    for parts in sequences.values():
        assert all(o == sum(n for _, n in sorted(parts)[:k]) for k, (o, _) in enumerate(sorted(parts)))
        assert sum(n for _, n in parts) <= 2048
    for parts in documents.values():
        assert sum(n for _, n, _ in parts) == parts[0][2]
