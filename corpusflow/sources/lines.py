"""Line tables: one row per line of a file body, document text or received message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.session import default_parallelism


def file_lines(files: DataFrame, *carry: str, spread: bool = True) -> DataFrame:
    """Split each ``body`` into ``(carry..., line_no, line)`` rows.

    ``line_no`` is the 1-based position of the line in its body.  Lines split at LF,
    CR or CRLF, a final terminator adds no line and a leading BOM is dropped from the
    first line.  With ``spread`` the lines of a corpus read by few scan tasks are
    hash-distributed before the (expensive) tokenizing that follows.
    """
    few = spread and files.rdd.getNumPartitions() < default_parallelism(files.sparkSession)
    lines = files.select(
        *carry, F.posexplode(T.body_lines(F.col("body"))).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long") + 1)
    if few:
        lines = lines.repartition(default_parallelism(files.sparkSession), *carry, "line_no")
    return lines


def file_lines_with_offsets(files: DataFrame, *carry: str, key: str = "file_id") -> DataFrame:
    """Lines of each body with the UTF-8 byte offset at which each line starts.

    Offsets start at 0 in each file and count terminators (CRLF is two bytes); a
    leading BOM is not part of the first line (offset 0) but its three bytes count
    in the offsets of every later line.  A body lies in one row, so its offsets are
    summed inside that row and no line is shuffled.
    """
    kept = [key, *(c for c in carry if c != key)]
    split = files.select(*kept, "body", T.body_lines(F.col("body")).alias("_lines"))
    starts = split.select(*kept, "_lines", T.line_starts(F.col("body"), F.col("_lines")).alias("_starts"))
    rows = F.arrays_zip(F.col("_lines").alias("line"), F.slice("_starts", 1, F.size("_lines")).alias("offset"))
    return starts.select(*kept, F.posexplode(rows).alias("_pos", "_row")).select(
        *kept, (F.col("_pos").cast("long") + 1).alias("line_no"), F.col("_row.offset").alias("offset"), F.col("_row.line").alias("line")
    )


def document_lines(documents: DataFrame, *carry: str, spread: bool = True) -> DataFrame:
    """Lines of ``documents.text`` split at LF only: ``(carry..., line_no, line)``.

    A final LF adds no line, null or empty text gives none and a CR stays in its line.
    """
    few = spread and documents.rdd.getNumPartitions() < default_parallelism(documents.sparkSession)
    lines = documents.select(
        *carry, F.posexplode(T.lf_lines(F.col("text"))).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long") + 1)
    if few:
        lines = lines.repartition(default_parallelism(documents.sparkSession), *carry, "line_no")
    return lines
