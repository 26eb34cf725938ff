"""Word count and next word over folders of text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import text as X
from corpusflow.plans import corpus as C
from corpusflow.session import work_folder
from corpusflow.sources import text_folders as io
from corpusflow.sources.byte_ranges import RANGE_BYTES, read_lines_with_offsets


def folder_word_count(spark: SparkSession, folders: Sequence[str], output: str | None = None) -> DataFrame:
    """Case-sensitive word count of all files in ``folders``, also written as ``word<TAB>n`` text.

    Fails if ``output`` exists.
    """
    lines = io.read_text_lines(spark, *folders)
    return C.export_counts(X.word_count(lines), output or work_folder(spark, "folder_word_count"))


def folder_next_word(spark: SparkSession, folders: Sequence[str], output: str | None = None) -> DataFrame:
    """Each word's most frequent clean next word over all files in ``folders``, in two stages.

    Pair counts go to ``<output>/intermediate``, the result to ``<output>/output``; fails if either exists.
    """
    base = output or work_folder(spark, "folder_next_word")
    for part in ("intermediate", "output"):
        if io.path_exists(spark, f"{base}/{part}"):
            raise FileExistsError(f"{base}/{part}")
    lines = io.read_text_lines(spark, *folders)
    io.write_kv(X.bigram_count(lines), C.pair_key(), "n", f"{base}/intermediate")
    C.stage_two(spark, f"{base}/intermediate", f"{base}/output", mode="errorifexists")
    return C.read_next_words(spark, f"{base}/output")


def folder_line_offsets(spark: SparkSession, folders: Sequence[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(path, offset, line)``: every line of all files in ``folders`` with the byte at which it starts.

    Files may be larger than a task's memory; each is read in ranges of ``range_bytes``.
    """
    return read_lines_with_offsets(spark, *folders, range_bytes=range_bytes)
