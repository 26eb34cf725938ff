"""Approximate counting: distinct counts, count-min frequencies and
MinHash similarity, all as Spark aggregations whose state has a fixed size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators import graph as G


def approx_distinct(df: DataFrame, *cols: str, lg_k: int = 16) -> DataFrame:
    """One row ``estimate``: HyperLogLog estimate of the distinct values of ``cols``.

    Each task builds a sketch of ``2**lg_k`` registers and the sketches are merged;
    with ``lg_k = 16`` the relative standard error is about 0.4%, so 2% is five
    standard errors.  Several columns are hashed together to one 64-bit value.
    """
    key = F.col(cols[0]) if len(cols) == 1 else F.xxhash64(*cols)
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("estimate"))


def count_min_table(counts: DataFrame, col: str, eps: float, delta: float, seed: int = 17) -> DataFrame:
    """A count-min sketch of counted values ``(col, n)`` as a table ``(row, cell, n)``.

    ``depth = ceil(ln(1/delta))`` rows of ``width = ceil(e/eps)`` counters; each value
    adds its count to one cell per row.  The table has at most ``depth * width`` rows, a
    size fixed by the parameters and not by the data.
    """
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1.0 / delta))
    rows = counts.select(F.col(col).alias("v"), "n", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    cells = rows.select("row", F.pmod(F.xxhash64("v", "row", F.lit(seed)), F.lit(width)).alias("cell"), "n")
    return cells.groupBy("row", "cell").agg(F.sum("n").alias("n")), width, depth


def count_min_estimates(
    values: DataFrame, col: str, sketch: DataFrame, width: int, depth: int, seed: int = 17
) -> DataFrame:
    """``(col, n)``: the smallest counter of each value over the sketch rows.

    The estimate never falls below the true count; the sketch table is broadcast,
    its size being bounded by ``depth * width``.
    """
    probes = values.select(col, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")).select(
        col, "row", F.pmod(F.xxhash64(F.col(col), "row", F.lit(seed)), F.lit(width)).alias("cell")
    )
    return probes.join(F.broadcast(sketch), ["row", "cell"]).groupBy(col).agg(F.min("n").alias("n"))


def minhash_signatures(sets: DataFrame, key: str, items: str, hashes: int, seed: int = 7) -> DataFrame:
    """``(key, sig)``: ``hashes`` min-hash values of each non-empty set of longs."""
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.array_min(F.transform(F.col(items), lambda x: F.xxhash64(x, i, F.lit(seed)))),
    )
    return sets.where(F.size(items) > 0).select(key, sig.alias("sig"))


def lsh_candidate_pairs(signatures: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, that agree on every row of some band.

    A bucket of users with identical bands is paired with the split grid of
    ``member_pairs`` so a crowded bucket never lands in a single task.
    """
    banded = signatures.select(
        key,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    pairs = G.member_pairs(banded, ["band", "bucket"], key, "a", "b")
    return pairs.where(F.col("a") < F.col("b")).select("a", "b").distinct()


def jaccard(pairs: DataFrame, sets: DataFrame, key: str, items: str) -> DataFrame:
    """Exact Jaccard similarity of each candidate pair's sets."""
    left = sets.select(F.col(key).alias("a"), F.col(items).alias("sa"))
    right = sets.select(F.col(key).alias("b"), F.col(items).alias("sb"))
    joined = pairs.join(left, "a").join(right, "b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return joined.select("a", "b", (inter / union).alias("similarity"))
