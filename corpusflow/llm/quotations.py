"""Conversations from messages that quote each other.

A message's lines carry their quote level as leading ``>`` marks.  Consecutive lines of one level are
a passage.  Normalised lines, and runs of 2, 4, 8 and 16 lines, are hashed, and quoted ones are
joined to the latest earlier message of the conversation that wrote the same.  The message that wrote
the longest run a reply quotes at the lowest level is the one it answers.  Parents are then followed
to the start of each thread by pointer doubling, which takes as many rounds as the logarithm of the
longest chain of replies.

A conversation's turns are searched in blocks that pass their last writer of a line on, so a line
that everybody writes in a very long conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.line_frequency import let
from corpusflow.session import materialize

MARKS = r"^(?:[ \t]*>)+[ \t]?"
RUNS = [1, 2, 4, 8, 16]  # lines that are compared together
BLOCK_TURNS = 4096
ROW_MESSAGES = 1000  # a longer thread is returned turn by turn


def quote_level(line: Column) -> Column:
    """Number of leading ``>`` marks; blanks may stand before and between them."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def _lines(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: F.struct(quote_level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("line")))


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.lower(F.regexp_replace(line, r"\s+", " "))))


def _threads(parents: DataFrame) -> DataFrame:
    """``(message, root, depth)`` from ``(message, parent)``; a message without parent is a root."""
    state = materialize(parents.select("message", F.coalesce("parent", "message").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")), "replies")
    while True:
        above = state.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        state = materialize(
            state.join(above, "root").select("message", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "replies"
        )
        if not state.where("moved").limit(1).count():
            return state.drop("moved")


def _passages(lines: Column) -> Column:
    """Every run of RUNS lines of one level in ``lines(level, line)``, as ``(size, level, line)`` with the run's hash."""

    def doubled(runs: Column, half: int) -> Column:
        def both(x: Column, i: Column) -> Column:
            after = F.get(runs, i + half)
            return F.when(after["level"] == x["level"], F.struct(x["level"].alias("level"), F.xxhash64(x["line"], after["line"]).alias("line")))

        return F.transform(runs, both)

    def sized(runs: Column, at: int) -> Column:
        here = F.transform(F.filter(runs, lambda x: x.isNotNull()), lambda x: F.struct(F.lit(RUNS[at]).alias("size"), x["level"].alias("level"), x["line"].alias("line")))
        if at + 1 == len(RUNS):
            return here
        longer = let(doubled(runs, RUNS[at]), lambda next_runs: sized(next_runs, at + 1))
        return F.when(F.size(runs) > RUNS[at], F.concat(here, longer)).otherwise(here)

    return sized(lines, 0)


def _latest_writers(wrote: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(conv_id, line, turn, by)`` for each quoted line: the last turn before ``turn`` that wrote it, and its first message."""
    keys = ["conv_id", "line"]
    said = wrote.groupBy(*keys, "turn").agg(F.min("message").alias("message")).select(*keys, "turn", F.struct("turn", "message").alias("by"), F.lit(False).alias("asked"))
    asked = quotes.select(*keys, "turn").distinct().select(*keys, "turn", F.lit(None).cast(said.schema["by"].dataType).alias("by"), F.lit(True).alias("asked"))
    events = materialize(said.unionByName(asked).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)), "said-and-quoted")
    blocks = events.groupBy(*keys, "block").agg(F.max("by").alias("by"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, "block", F.max("by").over(earlier).alias("by")).where("by is not null")
    carried = carried.select(*keys, (F.col("block") * BLOCK_TURNS - 1).alias("turn"), "by", F.lit(False).alias("asked"), "block")
    before = Window.partitionBy(*keys, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = events.unionByName(carried).select(*keys, "turn", "asked", F.max("by").over(before).alias("by"))
    return found.where("asked and by is not null").drop("asked")


def _linked(messages: DataFrame) -> DataFrame:
    """The rows of ``linked_conversations`` with the ids of the message and of its thread's first message."""
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", _lines(F.col("text")).alias("lines")).withColumn("message", F.monotonically_increasing_id())
    own = F.filter("lines", lambda x: x["level"] == 0)
    hashed = F.transform(F.filter("lines", lambda x: F.trim(x["line"]) != ""), lambda x: F.struct(x["level"].alias("level"), _hash(x["line"]).alias("line")))
    rows = materialize(
        rows.select(
            "message", "conv_id", "turn", "role",
            F.btrim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \t\r\n")).alias("text"),
            hashed.alias("hashed"),
        ),
        "messages",
    )
    quoted = F.filter("hashed", lambda x: x["level"] > 0)
    placed = rows.where("turn is not null and conv_id is not null")
    wrote = placed.select("conv_id", "turn", "message", F.explode(F.array_distinct(_passages(F.filter("hashed", lambda x: x["level"] == 0)))).alias("p")).select("conv_id", "turn", "message", "p.line")
    quotes = placed.where(F.size(quoted) > 0).select("conv_id", "turn", "message", F.explode(_passages(F.col("hashed"))).alias("p")).select("conv_id", "turn", "message", "p.*").where("level > 0")
    hits = quotes.join(_latest_writers(wrote, quotes), ["conv_id", "line", "turn"])
    votes = hits.groupBy("message", "level", "size", "by").agg(F.count("*").alias("n"))
    best = votes.groupBy("message").agg(F.max(F.struct(-F.col("level"), "size", "n", "by")).alias("best")).select("message", F.col("best.by.message").alias("parent"), F.col("best.by.turn").alias("parent_turn"))
    linked = materialize(rows.withColumn("n_quoted", F.size(quoted).cast("long")).drop("hashed").join(best, "message", "left"), "linked-messages")
    threads = _threads(linked.select("message", "parent"))
    roots = linked.select(F.col("message").alias("root"), F.col("turn").alias("root_turn"))
    return linked.join(threads, "message").join(roots, "root")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each with the message it answers.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Only earlier turns of the same
    conversation can be quoted; a quote that matches none is dropped and links nothing.  Null or
    empty texts become empty; a null ``conv_id`` or ``turn`` links with nothing; repeated rows stay, and
    answers go to the first of them.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``parent_turn`` (null for the start of a thread),
    ``root_turn``, ``depth`` and ``n_quoted`` lines.
    """
    return _linked(messages).select("conv_id", "turn", "role", "text", "parent_turn", "root_turn", "depth", "n_quoted")


def threaded_conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations: one row per thread, its ``messages`` sorted so that answers follow what they answer.

    Takes the same rows as ``linked_conversations``.  A thread of over ROW_MESSAGES messages has a row
    per turn, and a turn of over that many messages several rows; sort these by ``from_turn`` and ``part``.

    Returns ``conv_id``, ``root_turn``, ``from_turn``, ``part`` and ``messages`` with ``turn``, ``role``, ``text``,
    ``parent_turn`` and ``depth``.
    """
    linked = materialize(_linked(messages).withColumn("at", F.coalesce("turn", F.lit(0))), "threaded-messages")
    turns = linked.groupBy("root", "at").agg(F.count("*").alias("here"))
    turns = turns.join(turns.groupBy("root").agg(F.sum("here").alias("whole")), "root").where(F.col("whole") > ROW_MESSAGES)
    spread = F.pmod(F.xxhash64("message"), F.ceil(F.col("here") / ROW_MESSAGES))
    dealt = linked.join(turns, ["root", "at"], "left").select(
        "conv_id", "root", "root_turn",
        F.when(F.col("whole").isNotNull(), F.col("turn")).otherwise(F.col("root_turn")).alias("from_turn"),
        F.coalesce(spread, F.lit(0)).alias("part"),
        F.struct("turn", "message", "role", "text", "parent_turn", "depth").alias("m"),
    )
    grouped = dealt.groupBy("root", "conv_id", "root_turn", "from_turn", "part").agg(F.sort_array(F.collect_list("m")).alias("m"))
    fields = ["turn", "role", "text", "parent_turn", "depth"]
    return grouped.select("conv_id", "root_turn", "from_turn", "part", F.transform("m", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("messages"))
