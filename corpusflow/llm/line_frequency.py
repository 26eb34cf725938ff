"""Quality rules: repetition within a text, and lines that recur across a host's documents.

Menus, notices and licence lines recur in documents that otherwise differ.  Every line is
normalised and hashed, and its distinct documents are counted within its host (equal texts
count as one document, so copies of a good text don't condemn it).  Lines above the limit are
removed, and a document of which almost nothing is left is rejected.

Everything is built-in column expressions.  Texts are read once; from then on only hashes and
word counts move.  A line that a third of all documents share becomes one row per task before
the shuffle, and the join with the frequent lines is one that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def text_words(text: Column) -> Column:
    """Runs of characters other than spaces and the controls 0x09-0x0D; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside eight-word windows that occur more than once in ``words``."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, k: F.when(k > 0, same(x, k - 1)).otherwise(False) | same(x, k + 1)), lambda x: x["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))).cast("long"))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(let(ordered, again), length)).otherwise(F.lit(0).cast("long"))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= WINDOW, let(let(hashed, windows), covered)).otherwise(F.lit(0).cast("long"))


def normal_line(line: Column) -> Column:
    """A line in lower case with runs of white space as one space, for comparing lines."""
    return F.trim(F.lower(F.regexp_replace(line, SPACES, " ")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column) -> Column:
    return F.xxhash64(normal_line(line))


def _measured(documents: DataFrame, host: str) -> DataFrame:
    """Per row: base measures, and the hash and word count of each line worth comparing."""
    text = F.col("text")
    lines = F.filter(_lines(text), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text", text_words(text).alias("words"), lines.alias("lines")
    )
    entries = F.transform(F.col("lines"), lambda x: let(normal_line(x), lambda y: F.struct(F.xxhash64(y).alias("line"), (F.size(F.split(y, " "))).alias("n"))))
    return rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.xxhash64("doc_id", "text").alias("key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        entries.alias("entries"),
    ).withColumn("content", F.xxhash64(F.transform("entries", lambda e: e["line"])))


def judged_documents(documents: DataFrame, host: str = "source", most_documents: int = 10, least_left: float = 0.1, short_line_words: int = 3, short_share: float = 0.2, long_share: float = 1e-5) -> DataFrame:
    """Measures and verdict of every document.

    A line is frequent if over ``most_documents`` different texts of its host hold it, and more than
    the share ``long_share`` of them all.  Lines of up to ``short_line_words`` words recur by chance or as
    headings, so they need the share ``short_share``, as menus and footers have.  ``kept`` is false for texts of fewer than 20 words, texts with over
    30 % of their words in repeated windows (``base_failed``) and texts that keep less than the
    share ``least_left`` of their words once frequent lines are gone.  A null text has no words; a
    null host is a host of its own; repeated rows each get the same verdict.

    Returns ``key`` (of id and text), ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, ``n_removed_words`` and
    ``removed``, the hashes of the document's frequent lines (null if none).
    """
    measured = materialize(_measured(documents, host), "line-measures")
    lines = measured.select("row", "host", "content", F.explode("entries").alias("e")).select("row", "host", "content", "e.line", "e.n")
    counted = lines.groupBy("host", "line", "n").agg(F.count_distinct("content").alias("found_in")).where(F.col("found_in") > most_documents)
    hosts = measured.groupBy("host").agg(F.count_distinct("content").alias("texts"))
    share = F.when(F.col("n") <= short_line_words, short_share).otherwise(long_share)
    frequent = materialize(counted.join(hosts, "host").where(F.col("found_in") > share * F.col("texts")).select("host", "line"), "frequent-lines")
    lost = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("n").alias("n_removed_words"), F.collect_set("line").alias("removed"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    gone = F.coalesce("n_removed_words", F.lit(0).cast("long"))
    return measured.drop("entries", "content", "host").join(lost, "row", "left").select(
        "key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - gone >= least_left * F.col("n_words"))).alias("kept"),
        gone.alias("n_removed_words"),
        "removed",
    )


def cleaned_documents(documents: DataFrame, **limits) -> DataFrame:
    """Documents that pass, without their frequent lines; same columns, ``n_chars`` brought up to date."""
    verdicts = judged_documents(documents, **limits).where("kept").groupBy("key").agg(F.first("removed").alias("removed"))
    left = F.array_join(F.filter(_lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains("removed", line_hash(x)), F.lit(False))), "\n")
    joined = documents.withColumn("key", F.xxhash64("doc_id", "text")).join(verdicts, "key")
    cleaned = joined.withColumn("text", F.when(F.col("removed").isNotNull(), left).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(*documents.columns)


def corpus_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdicts over the ``documents`` table; a document's host is its source."""
    documents = read_table(spark, tables, "documents", "doc_id", "text", "source")
    return judged_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"
    )
