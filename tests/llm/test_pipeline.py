"""The document pipeline from raw rows to packed sequences."""

from __future__ import annotations

import corpus_pipeline

from .conftest import made_up_text


def test_stages_keep_the_columns_and_drop_what_they_reject(spark, documents, texts, scratch):
    texts_by_id = dict(texts)
    item = " ".join(texts_by_id[20].split()[60:90])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == documents.columns
        path = f"{scratch}/{name.replace(' ', '-')}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert left[0].isdisjoint({40, 41, 42, 43, 44}) and left[1].isdisjoint({30, 31, 32}) and 20 in left[1] and 20 not in left[2]
    documents.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """Two changed words leave 90 of 110 five-word shingles in common."""
    words = made_up_text(1, 104).split()
    changed = ["changed" if k in (30, 70) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]
