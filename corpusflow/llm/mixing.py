"""Mixing sources to target weights down a tree of domains, languages and sources.

A budget of words runs down the tree.  Siblings share their parent's words by weight; one that
can't use its share, even when repeated ``most_epochs`` times, leaves the rest to its siblings,
and only what all siblings together can't use goes to other branches.  Each leaf then gives whole
epochs, and of one more epoch, in an order drawn from the seed, the documents that still fit.

Built-in column expressions throughout.  The place where a leaf's last epoch ends is found in two
steps: documents fall into about as many slots as a slot has documents, slot totals are added up,
and only the slot in which the budget ends is added up document by document.  So no task ever
sorts a whole leaf, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.line_frequency import text_words
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]

# Target weights: articles before books before notes, and English as much as other languages together.
WEIGHTS = {"notes": 1.0, "articles": 6.0, "books": 3.0, "en": 3.0}


def _weight(weights: dict[str, float], levels: list[str]) -> Column:
    """Weight of the tree node named by ``levels``: by its path, else by its own name, else 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", *levels)), F.try_element_at(table, F.col(levels[-1])), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, weights: dict[str, float], share: float, most_epochs: int) -> DataFrame:
    """Words to take from every leaf of ``leaves(domain, lang, source, words, texts)`` as ``budget``."""
    nodes = leaves.withColumn("room", F.col("words") * float(most_epochs))
    for depth in (3, 2, 1):
        path, above = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = nodes.withColumn(f"weight{depth}", _weight(weights, path))
        room = F.when(F.col(f"weight{depth}") > 0, F.col("room") if depth == 3 else F.col(f"room{depth + 1}_all")).otherwise(0.0)
        first = F.row_number().over(Window.partitionBy(*path).orderBy(*LEVELS)) == 1
        nodes = nodes.withColumn(f"room{depth}", room).withColumn(f"first{depth}", first)
        nodes = nodes.withColumn(f"room{depth}_all", F.sum(F.when(first_of(depth), F.col(f"room{depth}")).otherwise(0.0)).over(Window.partitionBy(*above, F.lit(0))))
    total = F.sum("words").over(Window.partitionBy(F.lit(0))) * share
    nodes = nodes.withColumn("budget", F.least(total, F.col("room1_all")))
    for depth in (1, 2, 3):
        nodes = _pour(nodes, depth)
    return nodes.select(*LEVELS, "words", "texts", "budget")


def first_of(depth: int) -> Column:
    """True on one leaf of every node at ``depth``, which stands for the node in sums over siblings."""
    return F.col(f"first{depth}")


def _pour(nodes: DataFrame, depth: int) -> DataFrame:
    """Share each parent's ``budget`` among its children at ``depth``: by weight, up to their room.

    With children ordered by room per weight, the first ones fill up; the rest share what is left.
    """
    room, weight, path = F.col(f"room{depth}"), F.col(f"weight{depth}"), LEVELS[:depth]
    siblings = Window.partitionBy(*path[:-1], F.lit(0))
    counts = first_of(depth) & (weight > 0)
    own_room, own_weight = F.when(counts, room).otherwise(0.0), F.when(counts, weight).otherwise(0.0)
    ordered = siblings.orderBy(F.when(weight > 0, room / weight).otherwise(float("inf")), *path, ~first_of(depth), *LEVELS)
    before = F.sum(own_room).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum(own_weight).over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = counts & (room / weight * after + F.coalesce(before, F.lit(0.0)) <= F.col("budget") * (1 + 1e-12))
    nodes = nodes.withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), room).otherwise(0.0)).over(siblings)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(own_weight)).over(siblings)
    given = F.when(~counts, 0.0).when(F.col("full"), room).otherwise(F.greatest(F.lit(0.0), left) * weight / sharing)
    nodes = nodes.withColumn("given", given)
    return nodes.withColumn("budget", F.sum("given").over(Window.partitionBy(*path))).drop("full", "given")


def mixed_selection(documents: DataFrame, weights: dict[str, float] | None = None, share: float = 1.0, most_epochs: int = 4, seed: int = 1) -> DataFrame:
    """How often to take each document so that the mix meets the target weights.

    ``weights`` names tree nodes by path (``books/en``) or name (``en``); others weigh 1, and 0 leaves
    a branch out.  Domains go by length: notes of under 200 words, articles, and books of 5,000 or
    more.  The budget is ``share`` of all words.  Null languages and sources are branches of their
    own; texts without words are never taken.  Equal rows are ordered alike and may be taken together
    at the budget's end only as far as they fit.

    Returns the documents taken: ``key`` (of id and text), ``doc_id``, the tree path, ``n_words`` and
    ``copies``, from 1 to ``most_epochs``.
    """
    words = F.size(text_words(F.col("text"))).cast("long")
    domain = F.when(F.col("n_words") < 200, "notes").when(F.col("n_words") < 5000, "articles").otherwise("books")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS[1:]]
    sized = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), words.alias("n_words"), *named)
    sized = materialize(sized.where("n_words > 0").withColumn("domain", domain), "document-sizes")
    leaves = materialize(sized.groupBy(*LEVELS).agg(F.sum("n_words").alias("words"), F.count("*").alias("texts")), "leaves")
    plan = leaf_budgets(leaves, WEIGHTS if weights is None else weights, share, most_epochs)
    plan = plan.withColumn("epochs", F.floor(F.col("budget") / F.col("words") + 1e-9)).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("words"))
    plan = materialize(plan.withColumn("bits", F.ceil(F.log2(F.col("texts") + 1.0) / 2).cast("int")), "budgets")
    draw = F.xxhash64(F.lit(seed), "epochs", "key")
    drawn = sized.join(plan.select(*LEVELS, "epochs", "rest", "bits"), LEVELS).withColumn("draw", draw)
    drawn = drawn.withColumn("slot", F.expr("pmod(shiftright(draw, 64 - bits), shiftleft(1L, bits))"))
    slots = drawn.groupBy(*LEVELS, "slot", "rest").agg(F.sum("n_words").alias("held"))
    upto = Window.partitionBy(*LEVELS).orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slots.withColumn("upto", F.sum("held").over(upto))
    ends = slots.where("upto > rest").groupBy(*LEVELS).agg(F.min(F.struct("slot", (F.col("rest") - F.col("upto") + F.col("held")).alias("left"))).alias("end"))
    ends = materialize(ends.select(*LEVELS, F.col("end.slot").alias("last_slot"), F.col("end.left").alias("left")), "last-slots")
    placed = drawn.join(ends, LEVELS, "left")
    whole = placed.where("last_slot is null or slot != last_slot").withColumn("more", F.expr("int(last_slot is null or slot < last_slot)"))
    running = Window.partitionBy(*LEVELS).orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    border = placed.where("slot = last_slot").withColumn("more", (F.sum("n_words").over(running) <= F.col("left")).cast("int"))
    taken = whole.unionByName(border).withColumn("copies", (F.col("epochs") + F.col("more")).cast("int"))
    return taken.where("copies > 0").select("key", "doc_id", *LEVELS, "n_words", "copies")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken; same columns."""
    taken = mixed_selection(documents, **options).groupBy("key").agg(F.max("copies").alias("copies"))
    joined = documents.withColumn("key", F.xxhash64("doc_id", "text")).join(taken, "key")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*documents.columns)


def corpus_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of the ``documents`` table under the default weights."""
    documents = read_table(spark, tables, "documents", "doc_id", "text", "lang", "source")
    return mixed_selection(documents).drop("key")
