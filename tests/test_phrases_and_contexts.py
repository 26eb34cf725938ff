"""Phrase search against a plain scan, and next words from longer contexts."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import phrases as P
from corpusflow.plans import prediction, search

from conftest import assert_same_rows, rows


@pytest.mark.parametrize("module,name", [(P, "phrase_search"), (prediction, "next_word_by_context")])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, module, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)


def test_phrases_with_punctuation_and_repeats(spark, scratch):
    """Lines and phrases made up for the test."""
    lines = ["no no no, NO!", "", "  (no) no no", "yes -- no no", "e.g. no\tno"]
    phrases = ["no", "no no", "no no no", ", no !", "( no )", "e . g . no", "yes -- no", "no yes", "", "no no no , no !", "e . g . no no", "yes -- no no no no"]
    table = spark.createDataFrame([(7, k + 1, x) for k, x in enumerate(lines)], "file_id long, line_no long, line string")
    P.write_index(table, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    asked = spark.createDataFrame([(p.split(),) for p in phrases + phrases[:2]], "tokens array<string>")
    want = []
    for k, line in enumerate(lines):
        tokens = [x for x in (re.sub(r"\s+", "", run) for run in re.findall(r"\w+|\W+", line.lower())) if x]
        for p in phrases:
            n = len(p.split())
            want += [(p, 7, k + 1, i + 1) for i in range(len(tokens)) if 0 < n and tokens[i : i + n] == p.split()]
    assert rows(P.find_phrases(index, asked)) == rows(want) and want


def test_longer_contexts_predict_better(spark, sf001):
    larger = os.path.join(os.path.dirname(sf001), "sf0.1")
    hits = lambda df: df.agg(F.sum("pairs"), F.sum("known"), F.sum("hits")).first()
    longer, single = hits(prediction.next_word_context_accuracy(spark, larger)), hits(search.next_word_accuracy(spark, larger))
    assert longer[:2] == single[:2] and longer[2] > single[2]


def test_rows_of_one_word_are_the_next_words(spark, sf0001):
    from corpusflow.plans import corpus

    single = prediction.next_word_by_context(spark, sf0001).where(~F.col("context").contains(" ")).select("context", "next_word")
    assert rows(single) == rows(corpus.next_word(spark, sf0001))
