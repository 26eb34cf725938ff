"""Physical plans: no Cartesian products, no Python outside the extension points,
filters and column pruning at the scan, and results independent of partitioning."""

from __future__ import annotations

import pytest

from corpusflow.plans import corpus, documents, exports, feed, friends

from conftest import rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_JOBS = [
    (corpus, "word_counts"), (corpus, "bigram_counts"), (corpus, "top_next_words"), (corpus, "top_words"),
    (corpus, "document_frequency"), (corpus, "line_offsets"), (corpus, "initial_count_by_directory"),
    (documents, "document_next_word"), (feed, "feed_word_count"), (feed, "feed_next_word"),
    (exports, "next_word_from_exports"), (friends, "non_friend_candidates"), (friends, "common_friends"),
    (friends, "triangle_counts"), (friends, "reciprocity_violations"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_cartesian_and_no_python(spark, sf0001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(corpus.directory_union_lines(spark, sf0001))
    assert "PushedFilters: [In(dir," in plan or "PushedFilters: [IsNotNull(dir), In(dir," in plan
    plan = plan_of(exports.merge_partial_counts(spark, sf0001))
    assert "EqualTo(job,word)" in plan
    assert "ReadSchema: struct<job:string,line:string>" in plan


def test_results_do_not_depend_on_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(corpus.most_frequent_next(corpus.bigram_counts(spark, sf001)))
        b = rows(corpus.word_counts(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert rows(corpus.most_frequent_next(corpus.bigram_counts(spark, sf001))) == a
        assert rows(corpus.word_counts(spark, sf001)) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
