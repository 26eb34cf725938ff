"""Next-word prediction from the last few words: a table of contexts, looked up from the longest down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators import keyed as K
from corpusflow.plans import corpus as C
from corpusflow.session import materialize

LONGEST = 4  # words of a context


def _contexts(pieces: Column, longest: int, shorter: bool) -> Column:
    """For each clean piece after clean ones: the pieces before it, as ``(context, next_word)``.

    ``pieces`` holds null for rejected pieces.  With ``shorter`` every context of one to ``longest``
    pieces is listed, else only the longest unbroken one.
    """

    def at(i: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(i - 1, F.lit(longest)))
        found = F.transform(lengths, lambda k: F.struct(F.slice(pieces, i - k, k).alias("context"), F.element_at(pieces, i).alias("next_word")))
        whole = F.filter(found, lambda x: x["next_word"].isNotNull() & F.forall(x["context"], lambda w: w.isNotNull()))
        return whole if shorter else F.slice(whole, -1, 1)

    places = F.when(F.size(pieces) > 1, F.sequence(F.lit(2), F.size(pieces))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(places, lambda i: F.when(F.element_at(pieces, i).isNotNull() & F.element_at(pieces, i - 1).isNotNull(), at(i)).otherwise(F.slice(at(i), 1, 0))))


def _followed(lines: DataFrame, longest: int, shorter: bool, *by: str) -> DataFrame:
    pieces = F.transform(T.whitespace_tokens(F.col("line")), lambda p: F.when(T.is_clean_word(p), p))
    return lines.select(*by, pieces.alias("pieces")).select(*by, F.explode(_contexts(F.col("pieces"), longest, shorter)).alias("x")).select(*by, "x.*")


def context_table(lines: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``(context, next_word, n)``: what most often follows each context of one to ``longest`` words.

    Contexts are counted inside each task before they are shuffled, and the best next word of a
    common context is chosen from one row per task.
    """
    found = _followed(lines, longest, True)
    counts = found.groupBy(F.array_join("context", " ").alias("context"), "next_word").agg(F.count("*").alias("n"))
    best = K.top_n_per_key(counts, ["context"], [F.col("n").desc(), F.col("next_word").asc()], 1)
    return best.select("context", "next_word", "n")


def next_word_by_context(spark: SparkSession, tables: str) -> DataFrame:
    """The context table of the whole corpus."""
    return context_table(C.corpus_lines(spark, tables, "file_id"))


def predicted(contexts: DataFrame, table: DataFrame) -> DataFrame:
    """``contexts(row, context)`` with the ``guess`` of the longest known ending of each context, if any.

    ``context`` is an array of words; only the distinct endings are looked up.
    """
    lengths = F.sequence(F.lit(1), F.size("context"))
    endings = F.transform(lengths, lambda k: F.struct(k.alias("k"), F.array_join(F.slice("context", -k, k), " ").alias("ending")))
    asked = contexts.select("row", F.explode(endings).alias("x")).select("row", "x.*")
    known = asked.join(table.select(F.col("context").alias("ending"), F.col("next_word").alias("guess")), "ending")
    return contexts.join(known.groupBy("row").agg(F.max_by("guess", "k").alias("guess")), "row", "left")


def next_word_context_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Per directory, how often the table learned from files with even ids is right in the others.

    The measure is that of ``next_word_accuracy``, which looks at one word only.
    """
    lines = C.corpus_lines(spark, tables, "file_id", "dir")
    table = materialize(context_table(lines.where("file_id % 2 = 0")), "contexts")
    counts = _followed(lines.where("file_id % 2 != 0"), LONGEST, False, "dir").groupBy("dir", "context", "next_word").agg(F.count("*").alias("n"))
    tested = materialize(counts.withColumn("row", F.monotonically_increasing_id()), "tested-contexts")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return predicted(tested, table).groupBy("dir").agg(
        F.sum("n").alias("pairs"), count(F.col("guess").isNotNull())("known"), count(F.col("guess") == F.col("next_word"))("hits")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEXT_WORD_BY_CONTEXT_SQL = f"""WITH {C._FILE_LINES_SQL},
ws AS (SELECT list_filter(string_split_regex(line, '{T.SPACE_RUN}'), lambda x: x <> '') AS t FROM lines),
wi AS (SELECT t, unnest(range(2, len(t) + 1)) AS i FROM ws),
c AS (SELECT t[i - k : i - 1] AS context, t[i] AS next_word FROM wi, range(1, 5) AS r(k) WHERE k < i),
n AS (SELECT array_to_string(context, ' ') AS context, next_word, count(*)::BIGINT AS n FROM c
      WHERE regexp_matches(next_word, '{T.CLEAN_WORD}') AND len(list_filter(context, lambda x: NOT regexp_matches(x, '{T.CLEAN_WORD}'))) = 0
      GROUP BY ALL)
SELECT context, next_word, n FROM n QUALIFY row_number() OVER (PARTITION BY context ORDER BY n DESC, next_word) = 1"""
