"""Jobs over the shared ``documents`` corpus; each ``doc_id`` stands for one file
whose text splits into lines at LF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.functions import text as T
from corpusflow.operators import text as X
from corpusflow.plans.corpus import most_frequent_next
from corpusflow.sources.lines import document_lines
from corpusflow.sources.tables import read_table


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return document_lines(read_table(spark, tables, "documents", "doc_id", "text"), "doc_id")


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word-boundary token counts over all documents."""
    return X.word_count(lines(spark, tables))


def document_next_word(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent clean next word of each word over all documents."""
    return most_frequent_next(X.bigram_count(lines(spark, tables)))


_DOC_LINES_SQL = """
d AS (SELECT doc_id, text, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL AND text <> ''),
a AS (SELECT doc_id, CASE WHEN suffix(text, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END AS arr FROM d),
lines AS (SELECT doc_id, unnest(arr) AS line FROM a)"""

DOCUMENT_WORD_COUNT_SQL = f"""WITH {_DOC_LINES_SQL},
t AS (SELECT unnest(regexp_extract_all(line, '{T.BOUNDARY_TOKEN}')) AS word FROM lines)
SELECT word, count(*)::BIGINT AS n FROM t GROUP BY word"""

DOCUMENT_NEXT_WORD_SQL = f"""WITH {_DOC_LINES_SQL},
ws AS (SELECT list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t FROM lines),
wsi AS (SELECT t, unnest(range(1, len(t))) AS i FROM ws),
pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word FROM wsi
          WHERE regexp_matches(t[i], '{T.CLEAN_WORD}') AND regexp_matches(t[i + 1], '{T.CLEAN_WORD}')),
c AS (SELECT word, next_word, count(*) AS n FROM pairs GROUP BY word, next_word),
r AS (SELECT word, next_word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS k FROM c)
SELECT word, next_word FROM r WHERE k = 1"""
