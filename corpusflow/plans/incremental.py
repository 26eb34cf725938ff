"""A word-count table kept current by merging counts of newly changed files.

The table lives in a folder of versions ``v=<k>``; each holds the full ``counts``
and the ids of every file ``taken`` so far.  A run writes a new version, counts
first and the taken ids last, and a version counts as committed once the taken
ids' success marker exists.  Readers use the newest committed version, so a run
that fails part-way leaves the table as it was, and a repeated run finds no new
files and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import keyed as K
from corpusflow.operators import text as X
from corpusflow.session import work_folder
from corpusflow.sources.lines import file_lines
from corpusflow.sources.tables import read_table
from corpusflow.sources.text_folders import has_success_marker


def _versions(spark: SparkSession, store: str) -> list[int]:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(store)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def committed_version(spark: SparkSession, store: str) -> int | None:
    done = [v for v in _versions(spark, store) if has_success_marker(spark, f"{store}/v={v}/taken")]
    return done[-1] if done else None


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """The current ``(word, n)`` table (empty before the first run)."""
    v = committed_version(spark, store)
    if v is None:
        return spark.createDataFrame([], "word string, n long")
    return spark.read.parquet(f"{store}/v={v}/counts")


def update_counts(spark: SparkSession, tables: str, store: str, cutoff: dt.datetime) -> bool:
    """Merge the counts of files changed up to ``cutoff`` and not taken before.

    Returns whether a new version was committed.
    """
    current = committed_version(spark, store)
    files = read_table(spark, tables, "text_files", "file_id", "body", "modified_at").where(
        F.col("modified_at") <= F.lit(cutoff)
    )
    taken = None
    if current is not None:
        taken = spark.read.parquet(f"{store}/v={current}/taken")
        files = files.join(taken, "file_id", "left_anti")
    fresh = files.select("file_id").persist()
    try:
        if fresh.isEmpty():
            return False
        # the anti-join has already spread the new files over the shuffle partitions
        new_counts = X.word_count(file_lines(files.select("file_id", "body"), "file_id", spread=False))
        merged = new_counts if current is None else new_counts.unionByName(read_counts(spark, store))
        version = (_versions(spark, store) or [0])[-1] + 1
        target = f"{store}/v={version}"
        K.sum_by_key(merged, ["word"]).write.mode("errorifexists").parquet(f"{target}/counts")
        all_taken = fresh if taken is None else fresh.unionByName(taken)
        all_taken.write.mode("errorifexists").parquet(f"{target}/taken")
        return True
    finally:
        fresh.unpersist()


def incremental_word_count(spark: SparkSession, tables: str, store: str | None = None, runs: int = 3) -> DataFrame:
    """Build the counts table in ``runs`` runs with rising cutoffs over ``modified_at``
    (the last covering every file), then repeat the last run; returns the table."""
    path = store or work_folder(spark, "incremental_word_count")
    times = read_table(spark, tables, "text_files", "modified_at").agg(
        F.percentile_approx("modified_at", [i / runs for i in range(1, runs)]).alias("q"), F.max("modified_at").alias("m")
    ).first()
    cutoffs = [*(times["q"] or []), times["m"]] if times["m"] is not None else []
    for cutoff in cutoffs:
        update_counts(spark, tables, path, cutoff)
    if cutoffs:
        update_counts(spark, tables, path, cutoffs[-1])
    return read_counts(spark, path)
