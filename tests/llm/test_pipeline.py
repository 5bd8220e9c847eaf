from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[:5] == sorted(counts[:5], reverse=True) and counts[4] > 0.5 * counts[0]
