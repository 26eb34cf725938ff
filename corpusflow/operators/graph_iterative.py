"""Iterative graph algorithms: components, hop distance, PageRank, k-cores, labels.

Each round is a join of the current vertex values with the edge table and a
grouping by vertex.  The driver only loops and reads one number per round (how many
values changed), read from the round's written table.  Every round's values are written as a Parquet table in a run
folder below the session's checkpoint root and read back: that cuts the lineage,
so a lost executor recomputes at most one round, and gives the planner true sizes
for the next round's joins.  Tables of rounds older than the last two are removed;
the run wrote them itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import remove_made, work_folder


class Rounds:
    """Materializes the tables of an iterative job, one Parquet folder per round."""

    keep = 3

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.base = work_folder(self.spark, name)
        self.count = 0
        self.made: list[str] = []
        self.seen: dict = {}

    def pin(self, df: DataFrame, keep: bool = False, **metrics: Column) -> DataFrame:
        """Write ``df`` as the next round's table and read it back.

        ``metrics`` are aggregates over the written table (read from its files, so
        nothing is recomputed); their values are left in ``self.seen``.
        """
        path = f"{self.base}/t{self.count:05d}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        if metrics:
            row = self.spark.read.parquet(path).agg(*[m.alias(k) for k, m in metrics.items()]).first()
            self.seen = row.asDict()
        if not keep:
            self.made.append(path)
            while len(self.made) > self.keep:
                remove_made(self.spark, self.made.pop(0))
        return self.spark.read.parquet(path)


def _inputs(undirected: DataFrame, verts: DataFrame, name: str) -> tuple[DataFrame, DataFrame, Rounds]:
    """Materialize the graph once so every round joins a short plan."""
    rounds = Rounds(undirected, name)
    return rounds.pin(undirected.select("src", "dst"), keep=True), rounds.pin(verts.select("user_id"), keep=True), rounds


@contextmanager
def _kept_by_source(undirected: DataFrame) -> Iterator[DataFrame]:
    """The edges, dealt by ``src`` once and kept by the executors, so that rounds only move values along them."""
    parts = int(undirected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = undirected.repartition(parts, "src").persist()
    try:
        edges.count()  # later plans see how a filled cache is partitioned
        yield edges
    finally:
        edges.unpersist()


def connected_components(undirected: DataFrame, verts: DataFrame) -> DataFrame:
    """``(user_id, component)``: the smallest vertex id reachable from each vertex.

    Min-label propagation with pointer jumping: a vertex takes the smallest label
    among itself and its neighbours, then the label of that label.  Labels only
    decrease and stay inside the component, so the fixed point is the component's
    minimum; jumping shortens long chains to logarithmically many rounds.
    """
    undirected, verts, store = _inputs(undirected, verts, "connected_components")
    labels = store.pin(verts.select(F.col("user_id").alias("v"), F.col("user_id").alias("c")))
    edges = undirected.select(F.col("src").alias("v"), F.col("dst").alias("u"))
    while True:
        from_nbrs = (
            edges.join(labels.select(F.col("v").alias("u"), F.col("c").alias("cu")), "u")
            .groupBy("v")
            .agg(F.min("cu").alias("m"))
        )
        hooked = labels.join(from_nbrs, "v", "left").select(
            "v", F.col("c").alias("old"), F.least(F.col("c"), F.coalesce(F.col("m"), F.col("c"))).alias("c1")
        )
        jumped = hooked.join(
            hooked.select(F.col("v").alias("c1"), F.col("c1").alias("c2")), "c1", "left"
        ).select("v", "old", F.least(F.col("c1"), F.coalesce(F.col("c2"), F.col("c1"))).alias("c"))
        labels = store.pin(jumped, changed=F.sum((F.col("c") != F.col("old")).cast("long"))).drop("old")
        if not store.seen.get("changed"):
            break
    return labels.select(F.col("v").alias("user_id"), F.col("c").alias("component"))


def hop_distances(undirected: DataFrame, verts: DataFrame, source: int) -> DataFrame:
    """``(user_id, distance)`` for every vertex reachable from ``source`` (breadth first).

    Each round's frontier is written once and kept; the visited set is the union of
    the frontiers, so no round rewrites what earlier rounds found.
    """
    undirected, verts, store = _inputs(undirected, verts, "hop_distances")
    frontier = store.pin(
        verts.where(F.col("user_id") == F.lit(source)).select("user_id", F.lit(0).alias("distance")), keep=True
    )
    layers = [frontier]
    depth = 0
    size = frontier.count()
    while size > 0:
        depth += 1
        # neighbours of the frontier lie at most one hop nearer to the source
        visited = frontier.select("user_id")
        if len(layers) > 1:
            visited = visited.unionByName(layers[-2].select("user_id"))
        reached = (
            frontier.select(F.col("user_id").alias("src"))
            .join(undirected, "src")
            .select(F.col("dst").alias("user_id"))
            .distinct()
            .join(visited, "user_id", "left_anti")
        )
        frontier = store.pin(
            reached.select("user_id", F.lit(depth).alias("distance")), keep=True, size=F.count(F.lit(1))
        )
        size = store.seen.get("size") or 0
        layers.append(frontier)
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out.select("user_id", F.col("distance").cast("int"))


def pagerank(
    undirected: DataFrame, verts: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 300
) -> DataFrame:
    """``(user_id, rank)`` solving the damped random-walk equations.

    Dangling vertices (no neighbours) spread their rank evenly over all vertices.
    Rounds stop when no rank moves by more than ``tol`` relative to its value; the
    remaining error is then below ``tol * damping / (1 - damping)``.
    """
    undirected, verts, store = _inputs(undirected, verts, "pagerank")
    n_vertices = verts.count()
    if n_vertices == 0:
        return verts.select("user_id", F.lit(0.0).alias("rank"))
    with _kept_by_source(undirected) as edges:
        return _settled_ranks(edges, verts, store, n_vertices, damping, tol, max_rounds)


def _settled_ranks(
    edges: DataFrame, verts: DataFrame, store: Rounds, n_vertices: int, damping: float, tol: float, max_rounds: int
) -> DataFrame:
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    ranks = store.pin(
        verts.join(deg.withColumnRenamed("src", "user_id"), "user_id", "left").select(
            "user_id", F.coalesce(F.col("deg"), F.lit(0)).alias("deg"), F.lit(1.0 / n_vertices).alias("rank")
        )
    )
    dangling = ranks.where(F.col("deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n_vertices
    for _ in range(max_rounds):
        share = ranks.where(F.col("deg") > 0).select(
            F.col("user_id").alias("src"), (F.col("rank") / F.col("deg")).alias("share")
        )
        incoming = share.join(edges, "src").groupBy(F.col("dst").alias("user_id")).agg(F.sum("share").alias("inc"))
        spread = base + damping * dangling / n_vertices
        nxt = ranks.join(incoming, "user_id", "left").select(
            "user_id",
            "deg",
            (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("inc"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        ranks = store.pin(
            nxt,
            moved=F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            dangling=F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0)),
        ).drop("old")
        dangling = store.seen["dangling"]
        moved = store.seen["moved"]
        if moved is None or moved < tol:
            return ranks.select("user_id", "rank")
    raise RuntimeError(f"ranks still move by {moved} after {max_rounds} rounds")


def core_numbers(undirected: DataFrame, verts: DataFrame) -> DataFrame:
    """``(user_id, core)`` by repeated h-index of the neighbours' values.

    Starting from degrees, each vertex takes the largest ``h`` such that at least
    ``h`` neighbours hold a value of at least ``h``; the values only decrease and
    settle at the core numbers.  Each vertex has a table of how many neighbours hold
    which value.  A vertex whose value changed tells its neighbours the old and the new
    one, which correct their tables, so an edge is only used when there is news.
    """
    undirected, verts, store = _inputs(undirected, verts, "core_numbers")
    vertex = Window.partitionBy("user_id")
    downwards = vertex.orderBy(F.col("val").desc()).rowsBetween(Window.unboundedPreceding, 0)
    one = lambda val, k: F.struct(F.col(val).alias("val"), F.lit(k).alias("k"))
    with _kept_by_source(undirected) as edges:
        moved = edges.groupBy("src").agg(F.lit(None).cast("int").alias("old"), F.count(F.lit(1)).cast("int").alias("core"))
        counts = None
        while True:
            news = F.array_compact(F.array(F.when(F.col("old").isNotNull(), one("old", -1)), one("core", 1)))
            told = moved.join(edges, "src").select(F.col("dst").alias("user_id"), F.explode(news).alias("news"))
            told = told.select("user_id", "news.*", F.lit(None).cast("int").alias("core"))
            known = told if counts is None else counts.select("user_id", "val", "k", "core").unionByName(told)
            # dealt by vertex once, which serves the sums and both windows
            sums = known.repartition("user_id").groupBy("user_id", "val").agg(F.sum("k").cast("int").alias("k"), F.max("core").alias("core"))
            sums = sums.withColumn("at_least", F.sum("k").over(downwards).cast("int")).select(
                "user_id",
                "val",
                "k",
                F.coalesce(F.max("core").over(vertex), F.sum("k").over(vertex).cast("int")).alias("old"),
                F.max(F.least("val", "at_least")).over(vertex).alias("core"),
            )
            counts = store.pin(sums.where("k > 0"), changed=F.count_if(F.col("core") != F.col("old")))
            if not store.seen["changed"]:
                break
            moved = counts.where("core != old").groupBy(F.col("user_id").alias("src")).agg(F.max("old").alias("old"), F.max("core").alias("core"))
    cores = counts.groupBy("user_id").agg(F.max("core").alias("core"))
    return verts.join(cores, "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).alias("core"))


def label_propagation(undirected: DataFrame, verts: DataFrame, rounds: int = 10) -> DataFrame:
    """``(user_id, community)``: each round a vertex adopts its neighbours' most
    common label (ties to the smallest); stops early when no label changes."""
    undirected, verts, store = _inputs(undirected, verts, "label_propagation")
    labels = store.pin(verts.select("user_id", F.col("user_id").alias("community")))
    with _kept_by_source(undirected) as edges:
        for _ in range(rounds):
            votes = (
                edges.join(labels.select(F.col("user_id").alias("src"), F.col("community").alias("lab")), "src")
                .groupBy("dst", "lab")
                .agg(F.count(F.lit(1)).alias("k"))
            )
            best = votes.withColumn(
                "_r", F.row_number().over(Window.partitionBy("dst").orderBy(F.col("k").desc(), F.col("lab")))
            ).where("_r = 1")
            nxt = labels.join(best.select(F.col("dst").alias("user_id"), "lab"), "user_id", "left").select(
                "user_id", F.coalesce(F.col("lab"), F.col("community")).alias("community"), F.col("community").alias("old")
            )
            labels = store.pin(nxt, changed=F.sum((F.col("community") != F.col("old")).cast("long"))).drop("old")
            if not store.seen.get("changed"):
                break
    return labels
