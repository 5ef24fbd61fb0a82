"""The pipeline keeps clean documents and drops what each stage rejects."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, tables).persist()
        assert kept.schema.names == docs.schema.names, name
        assert 0.5 * left.count() < kept.count() < left.count(), name
        assert kept.exceptAll(left).count() == 0, name
        left = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, left, tables)
    assert encoded.count() == left.count()


def test_null_and_repeated_ids(spark, scratch_dir):
    passage = " ".join(f"question{n}" for n in range(60))
    copied, other = (" ".join(f"{word}{n}" for n in range(60)) for word in ("copied", "other"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, copied), (3, copied), (3, copied), (5, copied), (5, other), (None, passage), (5, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted(map(tuple, single.collect())) == [(3, copied), (5, other), (5, passage)]
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert sorted(r.text for r in clean.collect()) == [copied] * 4 + [other]
