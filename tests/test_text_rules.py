"""Token, pair and export rules on hand-written lines, with expected rows written by hand."""

from __future__ import annotations

import os

from corpusflow.operators import text as X
from corpusflow.plans import corpus as C
from corpusflow.plans import friends

from conftest import rows


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_words_and_initials(spark):
    lines = _lines(spark, ["The cat, the hat.", "THE cat's 2 hats", "", "Él _x 42"])
    once = ["'", ",", ".", "2", "42", "_x", "hat", "hats", "s"]
    assert _counts(X.word_count(lines)) == {"cat": 2} | dict.fromkeys([*once, "THE", "The", "the", "Él"], 1)
    assert _counts(X.word_count(lines, case_sensitive=False)) == {"cat": 2, "the": 3} | dict.fromkeys([*once, "él"], 1)
    assert _counts(X.initial_count(lines)) == {"c": 2, "h": 2, "t": 3} | dict.fromkeys("24sxé", 1)


def test_pairs_and_next_word(spark):
    lines = _lines(spark, ["to be or not to be", "to go", "  to   sleep", "To be, or", "x b", "x a", "a año b", "well-known fact", "route 66", "solo", "", None])
    pairs = X.bigram_count(lines)
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == {
        ("to", "be"): 2, ("be", "or"): 1, ("or", "not"): 1, ("not", "to"): 1, ("to", "go"): 1, ("to", "sleep"): 1,
        ("x", "b"): 1, ("x", "a"): 1, ("route", "66"): 1,
    }
    assert _counts(C.most_frequent_next(pairs)) == {"be": "or", "not": "to", "or": "not", "route": "66", "to": "be", "x": "a"}


def test_exported_pair_lines(spark):
    lines = _lines(spark, ["to-be\t2", "nodash\t3", "no-tab 3", "z-y\t0", "a\t-1", "a-b\tx", "a-b-c\t4"])
    assert rows(C.load_pair_counts(lines)) == [("a", "b-c", 4), ("to", "be", 2), ("z", "y", 0)]


def test_mark_that_is_a_word_survives_the_export(spark, scratch):
    """A blank line, then a line of one byte-order mark: the mark is text there."""
    body = "\n﻿﻿"
    spark.createDataFrame([(1, "/d", "/d/a", body)], "file_id long, dir string, path string, body string").write.parquet(f"{scratch}/text_files.parquet")
    assert rows(C.word_count(spark, scratch)) == rows(C.word_counts(spark, scratch)) != []


def test_friend_list_of_a_million_ids(spark, scratch):
    """A very long valid line loads; one bad id sends its line to the quarantine."""
    good = "7\t" + ",".join(map(str, range(1_000_000)))
    lists = [(1, "s", good), (2, "s", "8\t1,2x,3"), (3, "s", "9\t1,2 3")]
    spark.createDataFrame(lists, "list_id long, shard string, line string").write.parquet(f"{scratch}/friend_lists.parquet")
    out = os.path.join(scratch, "bad")
    loaded = friends.adjacency_load(spark, scratch, out).selectExpr("list_id", "size(friends)").collect()
    assert [tuple(r) for r in loaded] == [(1, 1_000_000)]
    assert sorted(r["list_id"] for r in spark.read.parquet(out).collect()) == [2, 3]
