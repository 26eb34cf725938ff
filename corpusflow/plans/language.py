"""Language identification of input files, learned from the labelled files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import classify as NB
from corpusflow.operators import text as X
from corpusflow.session import materialize
from corpusflow.sources.lines import file_lines
from corpusflow.sources.tables import read_table


def file_words(files: DataFrame) -> DataFrame:
    """``(doc, word, n)``: folded words (tokens holding a letter) of each file."""
    lines = file_lines(files.select("file_id", "body"), "file_id")
    toks = X.boundary_tokens(X.case_fold(lines), ["file_id"]).where(F.col("token").rlike(r"\p{L}"))
    return toks.groupBy(F.col("file_id").alias("doc"), F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def file_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """A language code for every file, by naive Bayes over word counts.

    The model learns from labelled files with an even ``file_id`` only, so the
    labelled files with an odd id measure it; the body alone decides a prediction,
    so identical bodies get identical codes.
    """
    files = read_table(spark, tables, "text_files", "file_id", "body", "lang")
    words = file_words(files)
    train = files.where(F.col("lang").isNotNull() & (F.col("file_id") % 2 == 0)).select(
        F.col("file_id").alias("doc"), F.col("lang").alias("label")
    )
    model, labels = NB.train_naive_bayes(words, train)
    docs = files.select(F.col("file_id").alias("doc"))
    pred = NB.predict_naive_bayes(words, docs, model, labels)
    return pred.select(F.col("doc").alias("file_id"), F.col("label").alias("lang"))


def word_count_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word counts per predicted language of the files.

    Languages are predicted once, and only their one row per file meets the lines.
    """
    languages = materialize(file_language_id(spark, tables), "file-languages")
    lines = file_lines(read_table(spark, tables, "text_files", "file_id", "body"), "file_id")
    return X.word_count(lines.join(languages, "file_id"), ["lang"])
