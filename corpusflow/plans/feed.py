"""Batch jobs over ``line_feed``: text lines received from collectors.

A redelivered message repeats its ``record_id`` as an identical row, so every job
keeps one row per ``record_id`` first (a shuffle on the id, which is never skewed)
and projects only the columns it needs before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators import text as X
from corpusflow.operators.keyed import top_n_per_key
from corpusflow.plans.corpus import _FOLD, most_frequent_next
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

FEED_COLUMNS = ("record_id", "source", "path", "offset", "line", "written_at", "received_at")


def deduplicated(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    cols = columns or FEED_COLUMNS
    keep = ["record_id", *[c for c in cols if c != "record_id"]]
    return read_table(spark, tables, "line_feed", *keep).dropDuplicates(["record_id"])


def received_lines(spark: SparkSession, tables: str, *carry: str) -> DataFrame:
    """Deduplicated non-null lines with a leading BOM removed."""
    df = deduplicated(spark, tables, *carry, "line").where(F.col("line").isNotNull())
    return df.select(*carry, T.strip_bom(F.col("line")).alias("line"))


def feed_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message, all columns unchanged."""
    return deduplicated(spark, tables).select(*FEED_COLUMNS)


def bom_stripped_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(record_id, line)`` with one leading U+FEFF removed; null lines stay null."""
    return deduplicated(spark, tables, "line").select("record_id", T.strip_bom(F.col("line")).alias("line"))


def feed_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Case-sensitive word counts per collector."""
    return X.word_count(received_lines(spark, tables, "source"), ["source"])


def feed_next_word(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent clean next word over the deduplicated stream of lines."""
    return most_frequent_next(X.bigram_count(received_lines(spark, tables)))


def first_received(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """``columns`` of the copy of each message that was received first, resends included.

    Of copies received at the same time the feed's counts, then the one of the smallest ``resend_id``.
    """
    copy = lambda resend: F.struct("received_at", resend.cast("long").alias("resend_id"), *columns).alias("copy")
    feed = read_table(spark, tables, "line_feed", "record_id", "received_at", *columns).select("record_id", copy(F.lit(None)))
    resends = read_table(spark, tables, "line_resends", "record_id", "received_at", "resend_id", *columns)
    return feed.unionByName(resends.select("record_id", copy(F.col("resend_id")))).groupBy("record_id").agg(F.min("copy").alias("copy")).select("record_id", *[f"copy.{c}" for c in columns])


def feed_trending_words(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each UTC day that rose most above the seven days before: ``(day, rank, word, rise)``.

    ``rise`` is how much more often a word came than its share in those days suggests.  Lines are
    counted per word and day first; only these counts are compared between days.
    """
    lines = first_received(spark, tables, "line", "written_at").where("line is not null and written_at is not null")
    words = lines.select(F.to_date("written_at").alias("day"), F.explode(T.folded_words(F.col("line"))).alias("word"))
    counts = materialize(words.groupBy("day", "word").agg(F.count("*").alias("n")), "words-by-day")
    week = lambda *by: Window.partitionBy(*by).orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    totals = counts.groupBy("day").agg(F.sum("n").alias("all")).withColumn("all_before", F.sum("all").over(week()))
    before = F.coalesce(F.sum("n").over(week("word")), F.lit(0))
    joined = counts.withColumn("before", before).join(totals.where("all_before > 0"), "day")
    rise = F.round(F.col("n") - (F.col("all") * F.col("before")).cast("double") / F.col("all_before"), 6)
    risen = joined.select("day", "word", rise.alias("rise")).where("rise > 0")
    top = top_n_per_key(risen, ["day"], [F.col("rise").desc(), F.col("word").asc()], n)
    return top.select("day", F.col("rank").cast("int"), "word", "rise")


_DEDUP_SQL = """
d AS (SELECT DISTINCT * FROM line_feed),
rl AS (SELECT record_id, source,
              CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
       FROM d WHERE line IS NOT NULL)"""

FEED_DEDUP_SQL = "SELECT DISTINCT record_id, source, path, \"offset\", line, written_at, received_at FROM line_feed"

BOM_STRIPPED_LINES_SQL = """
SELECT DISTINCT record_id, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
FROM line_feed"""

FEED_WORD_COUNT_SQL = f"""WITH {_DEDUP_SQL},
t AS (SELECT source, unnest(regexp_extract_all(line, '{T.BOUNDARY_TOKEN}')) AS word FROM rl)
SELECT source, word, count(*)::BIGINT AS n FROM t GROUP BY source, word"""

FEED_NEXT_WORD_SQL = f"""WITH {_DEDUP_SQL},
ws AS (SELECT list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t FROM rl),
wsi AS (SELECT t, unnest(range(1, len(t))) AS i FROM ws),
pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word FROM wsi
          WHERE regexp_matches(t[i], '{T.CLEAN_WORD}') AND regexp_matches(t[i + 1], '{T.CLEAN_WORD}')),
c AS (SELECT word, next_word, count(*) AS n FROM pairs GROUP BY word, next_word),
r AS (SELECT word, next_word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS k FROM c)
SELECT word, next_word FROM r WHERE k = 1"""

FEED_TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT record_id, line, written_at, received_at, NULL AS resend_id FROM line_feed
           UNION ALL SELECT record_id, line, written_at, received_at, resend_id FROM line_resends),
f AS (SELECT line, written_at::DATE AS day FROM (
        SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, resend_id NULLS FIRST) = 1)
      WHERE line IS NOT NULL AND written_at IS NOT NULL),
w AS (SELECT day, unnest(regexp_extract_all({_FOLD.format(x="line")}, '{T.WORD_CHAR}+')) AS word FROM f),
n AS (SELECT day, word, count(*) AS n FROM w WHERE regexp_matches(word, '{T.ALNUM_CHAR}') GROUP BY ALL),
d AS (SELECT day, sum(n) AS a FROM n GROUP BY day),
t AS (SELECT x.day, x.a, sum(y.a) AS b FROM d x JOIN d y ON y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY ALL),
p AS (SELECT n.day, n.word, n.n, coalesce(sum(n.n) OVER (PARTITION BY word ORDER BY day
             RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS p FROM n),
r AS (SELECT p.day, word, round(n - (a * p)::DOUBLE / b::DOUBLE, 6) AS rise FROM p JOIN t USING (day))
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY rise DESC, word))::INTEGER AS rank, word, rise FROM r WHERE rise > 0
QUALIFY rank <= 10"""
