"""Phrase search: a word index with positions, written once, and searches that look phrases up in it.

The index has a row for every token of every line, with the tokens that follow it.  Rows are sorted
by these, so a search reads only the row groups that can hold its phrases, and a common word spans
many files of the index.  A phrase meets the places of its first two tokens and is compared there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.plans import corpus as C
from corpusflow.session import work_folder
from corpusflow.sources.tables import read_table

LONGEST = 5  # tokens of a phrase
TOKEN_RUN = f"{T.WORD_CHAR}+|{T.NON_WORD_CHAR}+"
SPACES = r"[ \t\r\n\x0B\f]+"


def phrase_tokens(line: Column) -> Column:
    """Lower-cased runs of word characters and of other characters, those without white space."""
    runs = F.regexp_extract_all(F.lower(line), F.lit(TOKEN_RUN), 0)
    return F.array_remove(F.transform(runs, lambda x: F.regexp_replace(x, SPACES, "")), "")


def write_index(lines: DataFrame, folder: str, longest: int = LONGEST) -> None:
    """Writes the index of ``lines(file_id, line_no, line)``; fails if ``folder`` exists."""
    tokens = lines.select("file_id", "line_no", phrase_tokens(F.col("line")).alias("tokens"))
    places = tokens.select("file_id", "line_no", F.posexplode(F.transform("tokens", lambda _, i: F.slice("tokens", i + 1, longest))).alias("at", "words"))
    rows = places.select(
        F.element_at("words", 1).alias("first"), F.get("words", F.lit(1)).alias("second"), "words", "file_id", "line_no", (F.col("at") + 1).cast("long").alias("position")
    )
    order = ["first", "second", "file_id", "line_no", "position"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(folder)


def find_phrases(index: DataFrame, phrases: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Every place of every one of ``phrases(tokens)``: ``(phrase, file_id, line_no, position)``.

    Equal token lists are one search, and phrases without tokens find nothing.  Phrases of more than
    the ``longest`` tokens that the index keeps per row are found where all their parts follow one another.
    """
    searches = phrases.where(F.size("tokens") > 0).select("tokens").distinct()
    places = ["tokens", "file_id", "line_no", "position"]
    last = F.size("tokens") - longest
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(longest)), F.array(last)))
    parts = searches.where(last > 0).select("tokens", F.size(starts).alias("parts"), F.explode(starts).alias("at"))
    parts = parts.withColumn("part", F.slice("tokens", F.col("at") + 1, longest))
    found = _places(index, parts).withColumn("position", F.col("position") - F.col("at")).groupBy(*places, "parts").count()
    whole = _places(index, searches.where(last <= 0).withColumn("part", F.col("tokens")))
    both = whole.select(*places).unionByName(found.where("count = parts").select(*places))
    return both.select(F.array_join("tokens", " ").alias("phrase"), "file_id", "line_no", "position")


def _places(index: DataFrame, searches: DataFrame) -> DataFrame:
    """``searches`` with a row for every place where their ``part`` stands."""
    keyed = searches.withColumn("first", F.element_at("part", 1)).withColumn("second", F.get("part", F.lit(1)))
    several = index.join(keyed.where("second is not null"), ["first", "second"]).where(F.slice("words", F.lit(1), F.size("part")) == F.col("part"))
    return several.unionByName(index.join(keyed.where("second is null").drop("second"), "first"))


def phrase_search(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Where the received lines of two to five tokens stand in the files of the corpus."""
    path = folder or work_folder(spark, "phrase-index")
    write_index(C.corpus_lines(spark, tables, "file_id"), path)
    received = read_table(spark, tables, "line_feed", "line").where("line is not null")
    searches = received.select(phrase_tokens(T.strip_bom(F.col("line"))).alias("tokens")).where(F.size("tokens").between(2, LONGEST))
    return find_phrases(spark.read.parquet(path), searches)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKENS_SQL = f"list_filter(list_transform(regexp_extract_all({C._FOLD.format(x='line')}, '{TOKEN_RUN}'), lambda x: regexp_replace(x, '{SPACES}', '', 'g')), lambda x: x <> '')"

PHRASE_SEARCH_SQL = f"""WITH {C._FILE_LINES_SQL},
t AS (SELECT file_id, line_no, {_TOKENS_SQL} AS t FROM lines),
p AS (SELECT file_id, line_no, t, unnest(range(1, len(t) + 1)) AS i FROM t),
f AS (SELECT CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line FROM line_feed WHERE line IS NOT NULL),
s AS (SELECT DISTINCT {_TOKENS_SQL} AS s FROM f),
q AS (SELECT s, len(s) AS n FROM s WHERE len(s) BETWEEN 2 AND 5)
SELECT array_to_string(s, ' ') AS phrase, file_id, line_no::BIGINT AS line_no, i::BIGINT AS position
FROM p JOIN q ON t[i] = s[1] AND t[i + 1] = s[2] AND t[i : i + n - 1] = s"""
