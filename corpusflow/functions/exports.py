"""Patterns for count lines exported by earlier counting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WORD-NEXT<TAB>N: the word holds no hyphen or tab, the next word no tab (it may hold
# hyphens), the count is an optional minus sign and decimal digits.
BIGRAM_LINE = r"\A([^\t-]*)-([^\t]*)\t(-?[0-9]+)\z"

# WORD<TAB>N with a non-empty word without tabs.
WORD_LINE = r"\A([^\t]+)\t(-?[0-9]+)\z"


def parse_bigram_line(line: Column) -> Column:
    """struct(word, next_word, n) of a valid bigram count line, else null.

    A count that does not fit a long makes the line invalid.
    """
    count = F.regexp_extract(line, BIGRAM_LINE, 3).try_cast("long")
    ok = line.rlike(BIGRAM_LINE) & count.isNotNull()
    return F.when(
        ok,
        F.struct(
            F.regexp_extract(line, BIGRAM_LINE, 1).alias("word"),
            F.regexp_extract(line, BIGRAM_LINE, 2).alias("next_word"),
            count.alias("n"),
        ),
    )


def parse_word_line(line: Column) -> Column:
    """struct(word, n) of a valid word count line, else null."""
    count = F.regexp_extract(line, WORD_LINE, 2).try_cast("long")
    ok = line.rlike(WORD_LINE) & count.isNotNull()
    return F.when(ok, F.struct(F.regexp_extract(line, WORD_LINE, 1).alias("word"), count.alias("n")))
