"""Jobs over ``count_exports``: key/value count lines left by earlier counting jobs
(``WORD<TAB>N`` of word counts, ``WORD-NEXT<TAB>N`` of bigram counts), possibly
spread over many runs and shards with partial counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import exports as EX
from corpusflow.operators import extend
from corpusflow.operators import keyed as K
from corpusflow.session import work_folder
from corpusflow.sources import text_folders as io
from corpusflow.sources.tables import read_table


def export_lines(spark: SparkSession, tables: str, job: str | None = None) -> DataFrame:
    df = read_table(spark, tables, "count_exports", "line_id", "job", "shard", "line")
    return df.where(F.col("job") == job) if job else df


def kv_line_split(spark: SparkSession, tables: str) -> DataFrame:
    """Every exported line as ``(line_id, key, value)``, split at the first tab."""
    key, value = io.split_kv(F.col("line"))
    return export_lines(spark, tables).select("line_id", key.alias("key"), value.alias("value"))


def parsed_bigram_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = export_lines(spark, tables, "bigram")
    return lines.select("line_id", "shard", "line", EX.parse_bigram_line(F.col("line")).alias("p"))


def count_export_load(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Typed ``(line_id, word, next_word, n)`` of valid bigram lines; malformed lines
    go to a Parquet quarantine ``(line_id, shard, text)`` instead of failing the job."""
    parsed = parsed_bigram_lines(spark, tables)
    out = quarantine or work_folder(spark, "count_export_quarantine")
    parsed.where(F.col("p").isNull()).select("line_id", "shard", F.col("line").alias("text")).write.mode(
        "errorifexists"
    ).parquet(out)
    return parsed.where(F.col("p").isNotNull()).select("line_id", "p.word", "p.next_word", "p.n")


def word_count_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = export_lines(spark, tables, "word")
    parsed = lines.select(EX.parse_word_line(F.col("line")).alias("p"))
    return parsed.where(F.col("p").isNotNull()).select("p.word", "p.n")


def merge_partial_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One total per word over every valid partial-count line of every run and shard."""
    return K.sum_by_key(word_count_lines(spark, tables), ["word"])


def next_word_from_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Second stage alone: each word's successor with the largest positive total."""
    valid = parsed_bigram_lines(spark, tables).where(F.col("p").isNotNull()).select("p.word", "p.next_word", "p.n")
    totals = K.sum_by_key(valid, ["word", "next_word"])
    return K.argmax_by_key(totals, ["word"], "next_word")


def _sum_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user reducer: the total and the number of lines of one word."""
    return pd.DataFrame(
        {"word": [pdf["word"].iloc[0]], "n": [int(pdf["n"].sum())], "lines": [int(pdf["lines"].sum())]}
    )


def custom_group_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Merge partial word counts with a user-supplied pandas reducer.

    The reducer is a combiner, so each word is first reduced inside every Arrow
    batch and a hot word never loads all its lines into one task.
    """
    lines = word_count_lines(spark, tables).withColumn("lines", F.lit(1).cast("long"))
    return extend.custom_group_reduce(
        lines, ["word"], _sum_counts, "word string, n long, lines long", combine=True
    )


_BIGRAM_PARSE_SQL = rf"""
p AS (
  SELECT line_id, shard, line,
         regexp_extract(line, '{EX.BIGRAM_LINE}', 1) AS word,
         regexp_extract(line, '{EX.BIGRAM_LINE}', 2) AS next_word,
         TRY_CAST(regexp_extract(line, '{EX.BIGRAM_LINE}', 3) AS BIGINT) AS n,
         regexp_matches(line, '{EX.BIGRAM_LINE}') AS shaped
  FROM count_exports WHERE job = 'bigram'),
ok AS (SELECT * FROM p WHERE shaped AND n IS NOT NULL)"""

KV_LINE_SPLIT_SQL = """
SELECT line_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value
FROM count_exports"""

COUNT_EXPORT_LOAD_SQL = f"WITH {_BIGRAM_PARSE_SQL} SELECT line_id, word, next_word, n FROM ok"

MERGE_PARTIAL_COUNTS_SQL = rf"""
WITH p AS (
  SELECT regexp_extract(line, '{EX.WORD_LINE}', 1) AS word,
         TRY_CAST(regexp_extract(line, '{EX.WORD_LINE}', 2) AS BIGINT) AS n
  FROM count_exports WHERE job = 'word' AND regexp_matches(line, '{EX.WORD_LINE}'))
SELECT word, sum(n)::BIGINT AS n FROM p WHERE n IS NOT NULL GROUP BY word"""

NEXT_WORD_FROM_EXPORTS_SQL = f"""WITH {_BIGRAM_PARSE_SQL},
t AS (SELECT word, next_word, sum(n) AS n FROM ok GROUP BY word, next_word),
r AS (SELECT word, next_word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS k
      FROM t WHERE n > 0)
SELECT word, next_word FROM r WHERE k = 1"""
