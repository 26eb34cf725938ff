"""Text files of any size, read by byte ranges: every line with the offset at which it starts.

A file is cut into ranges, and each range is a row that any task can read.  A line belongs to the
range in which it starts, so a task skips the end of the line before its range and reads on to the
end of its last line.  Offsets are places in the file and need no sums over other ranges.  A task
holds one block of bytes, or one line if that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.extend import ship_code

RANGE_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20
_MARK = b"\xef\xbb\xbf"


def open_for_reading(path: str) -> BinaryIO:
    """A file of any store that Arrow knows: local or shared folders, HDFS and the usual object stores."""
    import re

    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def _line_ends(block: np.ndarray, whole: bool) -> np.ndarray:
    """Where the lines of a block end, terminators included.

    A carriage return at the end of the block may be half a terminator, and what follows the last
    terminator may be half a line, unless the file ends there (``whole``).
    """
    feed, turn = block == 10, block == 13
    ends = np.flatnonzero(feed | (turn & ~np.append(feed[1:], not whole))) + 1
    return np.append(ends, len(block)) if whole and (ends[-1] if len(ends) else 0) < len(block) else ends


def _lines(block: np.ndarray, ends: np.ndarray, skip: int) -> pa.Array:
    """The lines that end at ``ends``, without terminators and without the first ``skip`` bytes."""
    text = (block != 10) & (block != 13)
    text[:skip] = text[ends[-1] :] = False
    offsets = np.concatenate([[0], np.cumsum(text)])[np.concatenate([[0], ends])].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(block[text])])


def range_lines(file: BinaryIO, first: int, last: int, size: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Offsets and texts of the lines that start from byte ``first`` up to ``last`` of a file of ``size`` bytes.

    Lines end at LF, CR or CRLF, and a final terminator adds no line.  A byte-order mark at the
    start of the file is not part of the first line.
    """
    place = max(first - 1, 0)  # of the first byte held; the byte before a range tells whether a line starts there
    file.seek(place)
    held = b""
    while place < last and place + len(held) < size:
        held += file.read(max(block_bytes, len(held)))
        block = np.frombuffer(held, np.uint8)
        ends = _line_ends(block, place + len(held) >= size)
        if len(ends):
            starts = place + np.concatenate([[0], ends[:-1]])
            wanted = (starts >= first) & (starts < last)
            yield starts[wanted], _lines(block, ends, 3 if place == 0 and held.startswith(_MARK) else 0).filter(pa.array(wanted))
            held, place = held[ends[-1] :], place + int(ends[-1])


def file_ranges(spark: SparkSession, paths: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(path, size, first, last)`` for every range of every file; contents are not read."""
    files = spark.read.format("binaryFile").load(paths).where("length > 0").select("path", F.col("length").alias("size"))
    firsts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "size", F.explode(firsts).alias("first"))
    return ranges.withColumn("last", F.least("size", F.col("first") + range_bytes))


def read_lines_with_offsets(
    spark: SparkSession, *paths: str, range_bytes: int = RANGE_BYTES, opener: Callable[[str], BinaryIO] = open_for_reading
) -> DataFrame:
    """``(path, offset, line)`` for every line of the files under ``paths``, in UTF-8.

    ``offset`` is the number of bytes of the file before the line.  Empty files give no rows.  Tasks
    open the files with ``opener``, which a store that Arrow doesn't know needs of its own.  Files
    must be uncompressed, as compressed ones have no byte ranges.
    """
    ship_code()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with opener(row["path"]) as file:
                    for offsets, lines in range_lines(file, row["first"], row["last"], row["size"]):
                        yield pa.RecordBatch.from_arrays([pa.repeat(row["path"], len(lines)), pa.array(offsets, pa.int64()), lines], ["path", "offset", "line"])

    ranges = file_ranges(spark, list(paths), range_bytes)
    spread = ranges.repartition(max(1, min(ranges.count(), 10_000)), "path", "first")
    return spread.mapInArrow(read, "path string, offset long, line string")
