"""Approximate jobs: distinct words and pairs, frequencies, heavy hitters, similar
friend sets.  Each trades exactness for state whose size is fixed in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators import graph as G
from corpusflow.operators import sketches as SK
from corpusflow.operators import text as X
from corpusflow.plans.corpus import corpus_lines
from corpusflow.plans.friends import valid
from corpusflow.session import materialize


def folded_alnum_tokens(spark: SparkSession, tables: str) -> DataFrame:
    lines = corpus_lines(spark, tables, "file_id")
    return X.boundary_tokens(X.case_fold(lines), ["file_id"]).where(T.has_alnum(F.col("token"))).select(
        F.col("token").alias("word")
    )


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct case-sensitive tokens (HyperLogLog sketch)."""
    toks = X.boundary_tokens(corpus_lines(spark, tables, "file_id"))
    return SK.approx_distinct(toks, "token")


def approx_distinct_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct clean adjacent pairs (HyperLogLog sketch)."""
    pairs = X.clean_pairs(corpus_lines(spark, tables, "file_id"))
    return SK.approx_distinct(pairs, "word", "next_word")


def approx_word_frequencies(
    spark: SparkSession, tables: str, eps: float = 0.00005, delta: float = 0.001
) -> DataFrame:
    """Count-min estimate of every folded word's count: never under, and over by at
    most ``eps`` of all tokens with probability ``1 - delta`` per word."""
    counts = materialize(folded_alnum_tokens(spark, tables).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    sketch, width, depth = SK.count_min_table(counts, "word", eps, delta)
    sketch = sketch.checkpoint(eager=True)
    return SK.count_min_estimates(counts.select("word"), "word", sketch, width, depth).select("word", F.col("n").cast("double"))


def approx_top_words(spark: SparkSession, tables: str, share: float = 0.001) -> DataFrame:
    """Folded words holding at least ``share`` of all tokens, with their counts.

    Counts are combined inside each task before the shuffle, so a heavy word costs one row per
    task and the counts are exact at the price of an estimate.
    """
    counts = materialize(folded_alnum_tokens(spark, tables).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select("word", F.col("n").cast("double"))


def approx_friend_similarity(
    spark: SparkSession, tables: str, threshold: float = 0.5, bands: int = 35, rows: int = 3
) -> DataFrame:
    """Pairs of users with similar friend sets, found by MinHash LSH.

    Users agreeing on all ``rows`` min-hashes of one of ``bands`` bands become
    candidates (a pair of similarity 0.5 is missed with probability below 1%);
    candidates are then scored by their exact Jaccard similarity.
    """
    lists = G.normalized_lists(valid(spark, tables)).where(F.size("friends") > 0)
    sigs = SK.minhash_signatures(lists, "user_id", "friends", bands * rows)
    pairs = SK.lsh_candidate_pairs(sigs, "user_id", bands, rows)
    scored = SK.jaccard(pairs, lists, "user_id", "friends").where(F.col("similarity") >= F.lit(threshold))
    return scored.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "similarity")
