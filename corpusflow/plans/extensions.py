"""Jobs built on the user-code extension points."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from corpusflow.functions import text as T
from corpusflow.operators import extend
from corpusflow.plans.corpus import corpus_lines


def _compile_splitter():
    """Per-task setup: compile the whitespace pattern once."""
    return re.compile(T.SPACE_RUN.replace(r"\x0B", "\x0b").replace(r"\f", "\f").replace(r"\t", "\t"))


def _pieces(row, splitter):
    """A user row function: every non-empty whitespace piece of a line, numbered."""
    pieces = [p for p in splitter.split(row["line"]) if p]
    return [(row["file_id"], row["line_no"], i + 1, p) for i, p in enumerate(pieces)]


def custom_flat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace tokens of every line by a user-supplied row function with per-task
    setup; the rows equal those of the built-in whitespace tokenizer."""
    lines = corpus_lines(spark, tables, "file_id")
    return extend.custom_flat_map(
        lines, _pieces, "file_id long, line_no long, pos long, token string", setup=_compile_splitter
    )
