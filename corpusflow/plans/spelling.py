"""Did you mean: more frequent words that differ from a word by one or two letters.

Words are compared only where they share a key.  Two short words at most two edits apart become
equal when up to two letters are left out of each, so their keys are all such remains.  Long words
have too many of these; cut into three pieces, one piece stays whole under two edits and moves by at
most two places, so their keys are pieces.  Keys only propose pairs, whose distance is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.operators.keyed import top_n_per_key
from corpusflow.session import materialize
from corpusflow.sources.lines import file_lines
from corpusflow.sources.tables import read_table

EDITS = 2
SHORT = 16  # letters


def word_frequencies(lines: DataFrame) -> DataFrame:
    """``(word, n)`` of the case-folded words of ``lines``."""
    return lines.select(F.explode(T.folded_words(F.col("line"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _remains(word: Column) -> Column:
    """The word, and what is left of it without one or two letters."""
    letters = lambda w: F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>"))
    shorter = lambda w: F.transform(letters(w), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
    once = F.array_distinct(shorter(word))
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, shorter))))


def _piece(word: Column, size: Column, k: Column, shift: Column) -> Column:
    """Key of the ``k``-th third of a word of ``size`` letters, read ``shift`` places further on in ``word``."""
    start = F.floor(k * size / 3).cast("int")
    length = F.floor((k + 1) * size / 3).cast("int") - start
    return F.xxhash64(size, k, F.substring(word, F.greatest(start + shift, F.lit(0)) + 1, length))


def _pieces(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda k: _piece(word, F.length(word), k, F.lit(0)))


def _likely_pieces(word: Column) -> Column:
    """Keys of the pieces of all words that two edits can make of ``word``."""
    around = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    thirds = F.sequence(F.lit(0), F.lit(2))
    of_size = lambda size: F.flatten(F.transform(thirds, lambda k: F.transform(around, lambda s: _piece(word, size, k, s))))
    return F.array_distinct(F.flatten(F.transform(around, lambda d: of_size(F.length(word) + d))))


def suggestions(words: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` suggestions for every word of ``words(word, n)``: ``(word, rank, suggestion, edits)``.

    Words of two letters or less are all within two edits of each other, and single letters within
    one.  Only the most frequent of them can be suggested for that reason alone: nearer words come
    first, so ``2 * most`` words and ``most`` letters are enough.
    """
    size = F.length("word")
    short = words.where(size <= SHORT + EDITS).withColumn("key", F.explode(_remains(F.col("word"))))
    tiny = short.where("key = ''")
    short = materialize(short.where("key != ''").withColumn("key", F.xxhash64("key")), "short-words")
    long = words.where(size > SHORT)
    side = lambda rows, key, name: rows.select(key.alias("key"), F.struct("n", "word").alias(name))
    one, two = F.col("one"), F.col("two")
    first = lambda some, count: some.orderBy(F.desc("n"), "word").limit(count)
    common = first(tiny, 2 * most).union(first(tiny.where(size == 1), most))
    pairs = [
        side(short, F.col("key"), "one").join(side(short, F.col("key"), "two"), "key"),
        side(tiny, F.col("key"), "one").join(side(common, F.col("key"), "two"), "key"),
        side(long, F.explode(_likely_pieces(F.col("word"))), "one").join(side(long, F.explode(_pieces(F.col("word"))), "two"), "key"),
    ]
    found = None
    for some in pairs:
        some = some.where(one["n"] < two["n"]).select(one["word"].alias("word"), two["word"].alias("suggestion"), two["n"].alias("n"))
        found = some if found is None else found.unionByName(some)
    near = found.distinct().withColumn("edits", F.levenshtein("word", "suggestion", EDITS)).where("edits >= 0")
    top = top_n_per_key(near, ["word"], [F.asc("edits"), F.desc("n"), F.asc("suggestion")], most)
    return top.select("word", F.col("rank").cast("int"), "suggestion", "edits")


def spelling_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggestions for every word of the corpus."""
    lines = file_lines(read_table(spark, tables, "text_files", "file_id", "body"), "file_id")
    return suggestions(materialize(word_frequencies(lines), "word-frequencies"))
