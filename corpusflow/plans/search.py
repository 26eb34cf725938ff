"""Search and association measures over the files of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import keyed as K
from corpusflow.operators import text as X
from corpusflow.plans import corpus as C
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """For every case-folded word, the ascending ids of the files that hold it."""
    words = X.alnum_word_count(C.corpus_lines(spark, tables, "file_id"), ["file_id"])
    return words.groupBy("word").agg(F.sort_array(F.collect_list("file_id")).alias("files"))


def file_keywords(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each file that are frequent in it and rare in others, by TF-IDF.

    Term counts are written once; both the number of files per word and the scores come from them.
    """
    counts = materialize(X.alnum_word_count(C.corpus_lines(spark, tables, "file_id"), ["file_id"]), "term-counts")
    files = read_table(spark, tables, "text_files", "file_id").count()
    found = counts.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    score = F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("found_in")), 6)
    scored = counts.join(found, "word").select("file_id", "word", score.alias("score")).where("score > 0")
    top = K.top_n_per_key(scored, ["file_id"], [F.col("score").desc(), F.col("word").asc()], n)
    return top.select("file_id", F.col("rank").cast("int"), "word", "score")


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean pair with its count and lift: how many times as often it occurs as by chance."""
    pairs = materialize(C.bigram_counts(spark, tables), "pair-counts")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    first = pairs.groupBy("word").agg(F.sum("n").alias("a"))
    second = pairs.groupBy("next_word").agg(F.sum("n").alias("b"))
    lift = F.col("n") * F.lit(float(total)) / (F.col("a") * F.col("b").cast("double"))
    return pairs.join(first, "word").join(second, "next_word").select("word", "next_word", "n", lift.alias("lift"))


def next_word_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Per directory, how often the next word learned from files with even ids is right in the others."""
    lines = C.corpus_lines(spark, tables, "file_id", "dir")
    learned = C.most_frequent_next(X.bigram_count(lines.where("file_id % 2 = 0"))).withColumnRenamed("next_word", "guess")
    tested = X.bigram_count(lines.where("file_id % 2 != 0"), ["dir"])
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return tested.join(learned, "word", "left").groupBy("dir").agg(
        F.sum("n").alias("pairs"), count(F.col("guess").isNotNull())("known"), count(F.col("guess") == F.col("next_word"))("hits")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TERMS_SQL = f"""{C._FILE_LINES_SQL}, {C._FOLDED_TOKENS_SQL},
c AS (SELECT file_id, token AS word, count(*) AS n FROM ftokens
      WHERE regexp_matches(token, '{C.T.ALNUM_CHAR}') GROUP BY ALL)"""

INVERTED_INDEX_SQL = f"WITH {_TERMS_SQL} SELECT word, list(file_id ORDER BY file_id) AS files FROM c GROUP BY word"

FILE_KEYWORDS_SQL = f"""WITH {_TERMS_SQL},
f AS (SELECT word, count(*) AS f FROM c GROUP BY word),
s AS (SELECT file_id, word, round(n * ln((SELECT count(*) FROM text_files) / f), 6) AS score FROM c JOIN f USING (word)),
r AS (SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word)::INTEGER AS rank, word, score
      FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10"""

COLLOCATIONS_SQL = f"""WITH {C._FILE_LINES_SQL}, {C._PAIRS_SQL},
c AS (SELECT word, next_word, count(*)::BIGINT AS n FROM pairs GROUP BY ALL)
SELECT word, next_word, n, n * (sum(n) OVER ())::DOUBLE
       / (sum(n) OVER (PARTITION BY word) * (sum(n) OVER (PARTITION BY next_word))::DOUBLE) AS lift
FROM c"""

NEXT_WORD_ACCURACY_SQL = f"""WITH {C._FILE_LINES_SQL}, {C._PAIRS_SQL},
c AS (SELECT word, next_word, count(*) AS n FROM pairs WHERE file_id % 2 = 0 GROUP BY ALL),
g AS (SELECT word, next_word AS guess FROM c
      QUALIFY row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) = 1)
SELECT dir, count(*)::BIGINT AS pairs, count(guess)::BIGINT AS known, count(*) FILTER (guess = next_word)::BIGINT AS hits
FROM pairs LEFT JOIN g USING (word) WHERE file_id % 2 <> 0 GROUP BY dir"""
