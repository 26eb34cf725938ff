"""Keyed operators: merging partial counts, arg-max, top-N per key and ranked lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(counts: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Sum partial counts per key; associative, so any split of the input merges alike."""
    return counts.groupBy(*keys).agg(F.sum(n).cast("long").alias(n))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each key under a total ``order``, adding ``rank``.

    The rank filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so a hot key sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def argmax_by_key(
    df: DataFrame, keys: Sequence[str], item: str, n: str = "n", positive_only: bool = True
) -> DataFrame:
    """The ``item`` with the largest count per key; ties go to the smallest item.

    With ``positive_only`` a key whose counts are all zero or negative has no row.
    """
    src = df.where(F.col(n) > 0) if positive_only else df
    best = top_n_per_key(src, keys, [F.col(n).desc(), F.col(item).asc()], 1, rank="_rank")
    return best.select(*keys, item)


def global_top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of a whole table with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-N merged into one small
    partition, so only ``n`` rows per task move; the rank is then numbered over those.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ranked_list(df: DataFrame, keys: Sequence[str], item: str, rank: str, out: str, sep: str = ",") -> DataFrame:
    """Collapse ranked rows into one ``sep``-joined string per key, in rank order.

    Callers cut each key to a bounded number of rows first (see ``top_n_per_key``).
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(rank), F.col(item))))
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(packed, lambda s: s[item].cast("string")), sep).alias(out)
    )
