"""Tokenizing and counting operators over line tables.

Every operator takes a DataFrame with a ``line`` column and returns a new plan; the
grouping columns (``by``) are carried through, so the same operator counts words of
a whole corpus, of each directory or of each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import text as T


def case_fold(lines: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Lower-case ``line`` (full Unicode mapping, locale-independent) unless case-sensitive."""
    if case_sensitive:
        return lines
    return lines.withColumn("line", F.lower("line"))


def boundary_tokens(lines: DataFrame, by: Sequence[str] = (), positions: bool = False) -> DataFrame:
    """One row per word-boundary token: ``(by..., [pos,] token)``; blank lines give none."""
    toks = T.boundary_tokens(F.col("line"))
    if positions:
        return lines.select(*by, F.posexplode(toks).alias("pos", "token")).withColumn(
            "pos", F.col("pos").cast("long") + 1
        )
    return lines.select(*by, F.explode(toks).alias("token"))


def whitespace_tokens(lines: DataFrame, by: Sequence[str] = (), positions: bool = False) -> DataFrame:
    """One row per non-empty piece of a line split at ASCII whitespace runs."""
    toks = T.whitespace_tokens(F.col("line"))
    if positions:
        return lines.select(*by, F.posexplode(toks).alias("pos", "token")).withColumn(
            "pos", F.col("pos").cast("long") + 1
        )
    return lines.select(*by, F.explode(toks).alias("token"))


def clean_pairs(lines: DataFrame, by: Sequence[str] = (), positions: bool = False) -> DataFrame:
    """One row per clean adjacent pair ``(by..., [pos,] word, next_word)``.

    Without positions the pairs come from one regular-expression scan per line,
    which stays in generated code; with positions the line's pieces are numbered.
    """
    if not positions:
        pairs = lines.select(*by, F.explode(T.clean_pair_structs(F.col("line"))).alias("p"))
        return pairs.select(*by, F.col("p.word").alias("word"), F.col("p.next_word").alias("next_word"))
    pairs = lines.select(*by, F.explode(T.clean_pairs(T.whitespace_tokens(F.col("line")))).alias("p"))
    cols = [*by] + (["p.pos"] if positions else []) + [F.col("p.word").alias("word"), F.col("p.next_word").alias("next_word")]
    return pairs.select(*cols)


def word_count(lines: DataFrame, by: Sequence[str] = (), case_sensitive: bool = True) -> DataFrame:
    """Token frequencies ``(by..., word, n)``; map-side partial aggregation is automatic."""
    toks = boundary_tokens(case_fold(lines, case_sensitive), by)
    return toks.groupBy(*by, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def alnum_word_count(lines: DataFrame, by: Sequence[str] = (), case_sensitive: bool = False) -> DataFrame:
    """Counts of tokens that hold a Unicode letter or digit (folded by default)."""
    toks = boundary_tokens(case_fold(lines, case_sensitive), by).where(T.has_alnum(F.col("token")))
    return toks.groupBy(*by, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def initial_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Folded tokens per first Unicode letter or digit: ``(by..., initial, n)``."""
    toks = boundary_tokens(case_fold(lines, False), by)
    initials = toks.select(*by, T.initial(F.col("token")).alias("initial")).where(F.col("initial") != "")
    return initials.groupBy(*by, "initial").agg(F.count(F.lit(1)).alias("n"))


def bigram_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequencies of clean adjacent pairs: ``(by..., word, next_word, n)``."""
    return clean_pairs(lines, by).groupBy(*by, "word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(lines: DataFrame, doc: str = "file_id") -> DataFrame:
    """Number of distinct ``doc`` values each folded alphanumeric token occurs in."""
    toks = boundary_tokens(case_fold(lines, False), [doc]).where(T.has_alnum(F.col("token")))
    per_doc = toks.select(doc, F.col("token").alias("word")).distinct()
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
