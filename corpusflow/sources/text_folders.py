"""Key/value text folders: ``KEY<TAB>VALUE`` lines, as counting jobs exchange them.

Writers use Spark's text data source, which commits every part file before it
writes the ``_SUCCESS`` marker; ``errorifexists`` refuses an existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def kv_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``; a null side becomes '' so an empty value keeps its tab."""
    return F.concat(_text(key), F.lit("\t"), _text(value)).alias("value")


def split_kv(line: Column) -> tuple[Column, Column]:
    """Key before the first tab, value after it (null when the line has no tab)."""
    at = F.instr(line, "\t")
    key = F.when(at > 0, F.substring(line, F.lit(1), at - 1)).otherwise(line)
    value = F.when(at > 0, F.substring(line, at + 1, F.lit(2147483647)))
    return key, value


def write_kv(df: DataFrame, key: Column | str, value: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines and a success marker."""
    df.select(kv_line(key, value)).write.mode(mode).text(path)


def shard_of(key: Column | str, shards: int) -> Column:
    """Deterministic shard number in ``[0, shards)`` of a key."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(shards)).cast("int")


def write_sharded_kv(df: DataFrame, key: str, value: str, path: str, shards: int) -> None:
    """Write ``shards`` key-sorted shards, each key in exactly one shard.

    Rows are hashed to a shard, every shard is handled by exactly one task and
    written to its own ``shard=<i>`` folder, sorted by key within the file.
    """
    keyed = df.select(key, value, shard_of(key, shards).alias("shard"))
    (
        keyed.repartition(shards, "shard")
        .sortWithinPartitions("shard", key)
        .select("shard", kv_line(key, value))
        .write.mode("errorifexists")
        .partitionBy("shard")
        .text(path)
    )


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of every file under ``paths`` as ``(line)``, as one bag (duplicates kept)."""
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def read_kv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``KEY<TAB>VALUE`` lines back as ``(key, value)``, splitting at the first tab."""
    line = F.col("value")
    key, value = split_kv(line)
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))


def read_count_lines(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Read ``KEY<TAB>N`` lines as ``(key, n)``; the count follows the last tab."""
    line = F.col("value")
    return spark.read.text(path).select(
        F.regexp_extract(line, r"(?s)\A(.*)\t", 1).alias(key),
        F.regexp_extract(line, r"\t(-?[0-9]+)\z", 1).cast("long").alias("n"),
    )


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds the ``_SUCCESS`` marker of a completed write."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def holds_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Whether every entry under ``path`` is a Spark part file or a hidden entry.

    Used before replacing an unfinished output, so that a folder holding anything a
    text write would not have made is never replaced.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return True
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith("part-") or name.startswith("_") or name.startswith(".")):
            return False
    return True
