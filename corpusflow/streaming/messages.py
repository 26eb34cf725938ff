"""Counts over messages that arrive several times, from a feed and from resends.

A message counts as its first-received copy says, whichever copy is read first.  The stream keeps
the copies of every message as state; when an earlier copy turns up, the pairs of the copy counted
so far are taken back and those of the earlier one added.  All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions import text as T
from corpusflow.session import work_folder
from corpusflow.sources.tables import table_path
from corpusflow.streaming.sinks import UpsertTable
from corpusflow.streaming.sources import line_stream


def arrivals(feed: DataFrame, resends: DataFrame) -> DataFrame:
    """Copies of both tables as ``(record_id, copy)``; copies order by arrival, then the feed's before resends."""
    first = lambda resend: F.struct("received_at", resend.cast("long").alias("resend_id"), "line").alias("copy")
    return feed.select("record_id", first(F.lit(None))).unionByName(resends.select("record_id", first(F.col("resend_id"))))


def changed_lines(copies: DataFrame) -> DataFrame:
    """For every message that a micro-batch touches: the ``line`` that counts now, and ``before``, the one until now.

    The time of the micro-batch, which a replay repeats, tells new copies from known ones.
    """
    seen = copies.withColumn("seen", F.current_timestamp())
    held = seen.groupBy("record_id").agg(F.collect_list(F.struct("copy", "seen")).alias("held")).withColumn("now", F.current_timestamp())
    known = F.filter("held", lambda x: x["seen"] != F.col("now"))
    first = lambda some: F.array_min(F.transform(some, lambda x: x["copy"]))["line"]
    return held.select("record_id", first(F.col("held")).alias("line"), first(known).alias("before"))


def pair_changes(lines: DataFrame) -> DataFrame:
    """``(word, next_word, n)``: how much each clean pair's count changes with ``lines(line, before)``."""
    both = F.array(F.struct(F.col("line").alias("text"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("text"), F.lit(-1).alias("sign")))
    texts = lines.where(~F.col("line").eqNullSafe(F.col("before"))).select(F.explode(both).alias("x")).select("x.*").where("text is not null")
    pairs = texts.select(F.explode(T.clean_pair_structs(T.strip_bom(F.col("text")))).alias("pair"), "sign")
    return pairs.groupBy("pair.word", "pair.next_word").agg(F.sum("sign").alias("n")).where("n != 0")


def start_pair_counts(copies: DataFrame, table: UpsertTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``table`` at the clean pair counts of all messages read so far.

    New totals come from the table as it stood before the micro-batch, so a replayed one writes the
    same rows again.  A pair whose last message is taken back stays with a count of 0.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark, changes = batch.sparkSession, pair_changes(batch).persist()
        totals = changes
        if table.exists(spark):
            held = table.read(spark, before_epoch=epoch_id).join(changes.select("word", "next_word"), ["word", "next_word"], "left_semi")
            totals = changes.unionByName(held).groupBy("word", "next_word").agg(F.sum("n").alias("n"))
        table.write(totals, epoch_id)
        changes.unpersist()

    writer = changed_lines(copies).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_bigram_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Clean pair counts over the line stream and its resends, each message counted once."""
    base = folder or work_folder(spark, "stream_bigram_count")
    table = UpsertTable(f"{base}/table", ["word", "next_word"])
    copies = arrivals(*(line_stream(spark, table_path(tables, name)) for name in ("line_feed", "line_resends")))
    start_pair_counts(copies, table, f"{base}/checkpoint").awaitTermination()
    return table.read(spark).where("n > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIRST_COPIES_SQL = """
copies AS (SELECT record_id, line, written_at, received_at, NULL AS resend_id FROM line_feed
           UNION ALL SELECT record_id, line, written_at, received_at, resend_id FROM line_resends),
firsts AS (SELECT record_id, written_at, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line FROM copies
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, resend_id NULLS FIRST) = 1)"""

STREAM_BIGRAM_COUNT_SQL = f"""WITH {_FIRST_COPIES_SQL},
ws AS (SELECT list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t FROM firsts WHERE line IS NOT NULL),
wsi AS (SELECT t, unnest(range(1, len(t))) AS i FROM ws)
SELECT t[i] AS word, t[i + 1] AS next_word, count(*)::BIGINT AS n FROM wsi
WHERE regexp_matches(t[i], '{T.CLEAN_WORD}') AND regexp_matches(t[i + 1], '{T.CLEAN_WORD}') GROUP BY ALL"""
