"""Approximate jobs against exact counts, and the flat-map, incremental and
language jobs against their exact counterparts or held-out labels."""

from __future__ import annotations

import itertools

from corpusflow.plans import corpus as C
from corpusflow.plans import estimates as E
from corpusflow.plans import extensions as EXT
from corpusflow.plans import friends as FR
from corpusflow.plans import incremental as INC
from corpusflow.plans import language as L

from conftest import assert_same_rows, rows


def test_distinct_estimates_within_two_percent(spark, sf001):
    words = C.word_counts(spark, sf001).count()
    pairs = C.bigram_counts(spark, sf001).count()
    assert abs(E.approx_distinct_words(spark, sf001).first().estimate - words) <= 0.02 * words
    assert abs(E.approx_distinct_bigrams(spark, sf001).first().estimate - pairs) <= 0.02 * pairs


def test_word_frequencies_never_under(spark, sf001):
    exact = {r.word: r.n for r in C.folded_word_counts(spark, sf001).collect()}
    est = {r.word: r.n for r in E.approx_word_frequencies(spark, sf001).collect()}
    total = sum(exact.values())
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
    assert sum(est[w] <= exact[w] + 0.0001 * total for w in exact) >= 0.99 * len(exact)


def test_top_words_threshold(spark, sf001):
    exact = {r.word: r.n for r in C.folded_word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in E.approx_top_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0009 * total and abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_friend_similarity_against_all_pairs(spark, sf001):
    lists = {r.user_id: set(r.friends) for r in FR.friend_graph_normalize(spark, sf001).collect() if r.friends}
    truth = {}
    for a, b in itertools.combinations(sorted(lists), 2):
        j = len(lists[a] & lists[b]) / len(lists[a] | lists[b])
        if j >= 0.2:
            truth[(a, b)] = j
    got = {(r.user_a, r.user_b): r.similarity for r in E.approx_friend_similarity(spark, sf001).collect()}
    strong = {p for p, j in truth.items() if j >= 0.5}
    assert len(strong & set(got)) >= 0.95 * len(strong)
    assert all(p in truth and abs(got[p] - truth[p]) <= 0.1 for p in got)


def test_flat_map_equals_whitespace_tokens(spark, sf001):
    assert rows(EXT.custom_flat_map(spark, sf001)) == rows(C.whitespace_tokens(spark, sf001))


def test_incremental_equals_word_count(spark, sf001, scratch):
    store = f"{scratch}/counts"
    assert_same_rows(INC.incremental_word_count(spark, sf001, store), C.WORD_COUNT_SQL, sf001)
    before = INC.committed_version(spark, store)
    cutoff = spark.read.parquet(f"{sf001}/text_files.parquet").agg({"modified_at": "max"}).first()[0]
    assert INC.update_counts(spark, sf001, store, cutoff) is False
    assert INC.committed_version(spark, store) == before


def test_language_quality_on_held_out_files(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pred = {r.file_id: r.lang for r in L.file_language_id(spark, tables).collect()}
    files = spark.read.parquet(f"{tables}/text_files.parquet").collect()
    assert set(pred) == {f.file_id for f in files} and set(pred.values()) <= {"en", "es", "de", "fr"}
    held = [f for f in files if f.lang and f.file_id % 2 == 1 and f.body]
    assert sum(pred[f.file_id] == f.lang for f in held) >= 0.9 * len(held)
    by_body = {}
    for f in files:
        by_body.setdefault(f.body, set()).add(pred[f.file_id])
    assert all(len(v) == 1 for v in by_body.values())
