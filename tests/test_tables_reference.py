"""Graph, export, feed and document jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from corpusflow.plans import copurchase, corpus, documents, exports, feed, friends, language

from conftest import assert_same_rows, rows

JOBS = [
    (friends, "adjacency_load"), (friends, "friend_graph_normalize"), (friends, "friend_degrees"),
    (friends, "friends_of_friends"), (friends, "mutual_friend_counts"), (friends, "non_friend_candidates"),
    (friends, "common_friends"), (friends, "reciprocity_violations"), (friends, "triangle_counts"),
    (friends, "friend_recommendations"), (friends, "friend_recommendation_recall"), (copurchase, "copurchase_recommendations"),
    (exports, "kv_line_split"), (exports, "count_export_load"), (exports, "merge_partial_counts"),
    (exports, "next_word_from_exports"), (feed, "feed_dedup"), (feed, "bom_stripped_lines"),
    (feed, "feed_word_count"), (feed, "feed_next_word"), (feed, "feed_trending_words"), (documents, "document_word_count"),
    (documents, "document_next_word"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize(
    "module,name",
    [(friends, "friend_recommendations"), (exports, "count_export_load"), (feed, "feed_word_count")],
)
def test_matches_reference_sql_on_odd_rows(spark, odd, module, name):
    assert_same_rows(getattr(module, name)(spark, odd), getattr(module, name.upper() + "_SQL"), odd)


def test_custom_group_reduce_equals_merged_counts(spark, sf001):
    merged = {r.word: r.n for r in exports.merge_partial_counts(spark, sf001).collect()}
    reduced = exports.custom_group_reduce(spark, sf001).collect()
    assert {r.word: r.n for r in reduced} == merged
    assert sum(r.lines for r in reduced) == exports.word_count_lines(spark, sf001).count()


def test_words_count_under_the_language_of_their_file(spark, sf001):
    languages = language.file_language_id(spark, sf001)
    want = corpus.word_count_per_file(spark, sf001).join(languages, "file_id").groupBy("lang", "word").sum("n")
    assert rows(language.word_count_by_language(spark, sf001)) == rows(want)
