"""Friendship-graph operators over edge tables ``(user_id, friend_id)``.

A friend list ``L(u)`` is the set of ids on ``u``'s valid adjacency lines, without
``u`` itself.  Directed edges ``u -> f`` for ``f`` in ``L(u)`` are the "listed"
edges; the undirected graph joins ``x`` and ``y`` when either lists the other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.graph import parse_adjacency
from corpusflow.operators.keyed import ranked_list, top_n_per_key
from corpusflow.session import materialize

# Largest number of member pairs one task of a grouped self-join should emit.  A
# group of ``s`` members is cut into a ``b x b`` grid with ``b = ceil(s / SPLIT)``,
# so each cell pairs at most ``SPLIT`` by ``SPLIT`` members.
SPLIT = 2000

# A friend in more lists than this is a hub.  The largest hubs, at most MOST_HUBS, are counted by
# the sets of hubs that users list, since the pairs of their members grow with the square of the lists.
HUB_SIZE = 1000
MOST_HUBS = 12

# Where all pairs are wanted, hubs are friends in more than PAIRED_HUB_SIZE lists.  Users who list them are
# paired block by block: blocks of about FAN_BLOCK users, and at least LEAST_BLOCKS.
PAIRED_HUB_SIZE = 3000
FAN_BLOCK = 5000
LEAST_BLOCKS = 40


def parse_lists(lines: DataFrame) -> DataFrame:
    """``(list_id, shard, line, parsed)``; ``parsed`` is null for an invalid line."""
    return lines.select("list_id", "shard", "line", parse_adjacency(F.col("line")).alias("parsed"))


def valid_lists(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parsed").isNotNull()).select(
        "list_id", F.col("parsed.user_id").alias("user_id"), F.col("parsed.friends").alias("friends")
    )


def quarantined_lists(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parsed").isNull()).select("list_id", "shard", F.col("line").alias("text"))


def users(valid: DataFrame) -> DataFrame:
    """Every user with at least one valid line, even an empty one."""
    return valid.select("user_id").distinct()


def listed_edges(valid: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` with ``friend_id`` in ``L(user_id)``."""
    return (
        valid.select("user_id", F.explode("friends").alias("friend_id"))
        .where(F.col("user_id") != F.col("friend_id"))
        .distinct()
    )


def normalized_lists(valid: DataFrame) -> DataFrame:
    """``(user_id, friends)`` with ``friends`` = ``L(u)`` sorted ascending."""
    merged = valid.groupBy("user_id").agg(F.flatten(F.collect_list("friends")).alias("ids"))
    return merged.select(
        "user_id",
        F.array_sort(F.array_distinct(F.filter("ids", lambda x: x != F.col("user_id")))).alias("friends"),
    )


def undirected_edges(listed: DataFrame) -> DataFrame:
    """Both directions of every undirected edge: ``(src, dst)``, distinct."""
    fwd = listed.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    back = listed.select(F.col("friend_id").alias("src"), F.col("user_id").alias("dst"))
    return fwd.unionByName(back).distinct()


def both_ways(edges: DataFrame) -> DataFrame:
    """Edges ``(user_id, friend_id)`` held once, in both directions."""
    ways = F.array(
        F.struct("user_id", "friend_id"), F.struct(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    )
    return edges.select(F.explode(ways).alias("way")).select("way.*")


def vertices(valid: DataFrame, listed: DataFrame) -> DataFrame:
    """Users with a valid line plus every listed id."""
    return users(valid).unionByName(listed.select(F.col("friend_id").alias("user_id"))).distinct()


def member_pairs(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    left: str,
    right: str,
    split: int = SPLIT,
    rank: str | None = None,
) -> DataFrame:
    """All ordered pairs of different members sharing a group: ``(group..., left, right)``.

    A group of ``s`` members yields ``s * (s - 1)`` rows, so a group larger than
    ``split`` is cut into a ``b x b`` grid, ``b = ceil(s / split)``: the left copy of
    a member is salted by its own hash and replicated over every column of the grid,
    the right copy likewise over every row, and each pair meets in exactly one cell.
    Only the hot groups (at most one per ``split`` members) are joined back to the
    members; adaptive execution broadcasts that table when its measured size is
    small.  Other groups keep a 1 x 1 grid and no replication.
    With ``rank`` (a column of ``members``) only pairs whose left rank is below the
    right rank are joined, and the rank columns are returned as ``left_rank`` and
    ``right_rank``.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_s"))
    hot = sizes.where(F.col("_s") > split).select(*group, F.ceil(F.col("_s") / F.lit(split)).cast("int").alias("_b"))
    sized = members.join(hot, list(group), "left").withColumn("_b", F.coalesce(F.col("_b"), F.lit(1)))
    cells = F.sequence(F.lit(0), F.col("_b") - 1)
    own = F.pmod(F.xxhash64(F.col(member)), F.col("_b")).cast("int")
    extra = [F.col(rank).alias("_rank")] if rank else []
    lhs = sized.select(*group, F.col(member).alias(left), *extra, own.alias("_r"), F.explode(cells).alias("_c"))
    rhs = sized.select(*group, F.col(member).alias(right), *extra, F.explode(cells).alias("_r"), own.alias("_c"))
    if rank is None:
        return lhs.join(rhs, [*group, "_r", "_c"]).where(F.col(left) != F.col(right)).select(*group, left, right)
    a, b = lhs.alias("l"), rhs.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*group, "_r", "_c"]] + [F.col("l._rank") < F.col("r._rank")]
    return a.join(b, cond).select(
        *[F.col(f"l.{k}").alias(k) for k in group],
        F.col(f"l.{left}").alias(left),
        F.col(f"r.{right}").alias(right),
        F.col("l._rank").alias("left_rank"),
        F.col("r._rank").alias("right_rank"),
    )


def friends_of_friends(listed: DataFrame) -> DataFrame:
    """``(user_id, candidate_id, via_id)``: ``via`` is in both users' lists."""
    by_via = listed.select(F.col("friend_id").alias("via_id"), "user_id")
    return member_pairs(by_via, ["via_id"], "user_id", "user_id", "candidate_id").select(
        "user_id", "candidate_id", "via_id"
    )


def common_friend_counts(listed: DataFrame) -> DataFrame:
    """``(a, b, n)`` for ``a < b`` with ``n = |L(a) & L(b)| >= 1``: each pair is joined and counted once."""
    by_via = listed.select(F.col("friend_id").alias("via_id"), "user_id")
    pairs = member_pairs(by_via, ["via_id"], "user_id", "a", "b").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _directions(counts: DataFrame, forward: Column, back: Column) -> DataFrame:
    """Rows ``(a, b, n)`` as ``(user_id, candidate_id, n)`` in each wanted direction."""
    ways = [
        F.when(wanted, F.struct(F.col(user).alias("user_id"), F.col(other).alias("candidate_id"), "n"))
        for wanted, user, other in ((forward, "a", "b"), (back, "b", "a"))
    ]
    return counts.select(F.explode(F.array_compact(F.array(*ways))).alias("way")).select("way.*")


def largest_hubs(listed: DataFrame, hub_size: int = HUB_SIZE) -> list[int]:
    """The friends in the most lists, at most ``MOST_HUBS``, each in more than ``hub_size``."""
    sizes = listed.groupBy("friend_id").count().where(F.col("count") > hub_size)
    return [r.friend_id for r in sizes.orderBy(F.desc("count"), "friend_id").limit(MOST_HUBS).collect()]


def hub_bit(hubs: Sequence[int]) -> Column:
    """The bit of ``friend_id`` in a set of ``hubs``; 0 for other friends."""
    bit = F.lit(0).cast("long")
    for k, hub in enumerate(hubs):
        bit = F.when(F.col("friend_id") == hub, F.lit(1 << k).cast("long")).otherwise(bit)
    return bit


def with_hub_pairs(known: DataFrame, fans: DataFrame) -> DataFrame:
    """The pairs ``known(a, b, ...)``, ``a < b``, and all pairs of ``fans(user_id, hubs, ...)`` with a hub in common.

    ``one`` and ``two`` are the rows of both fans, in any order, or null if they share no hub.  Fans are sent to
    the cells of a grid of blocks of users, each with what is known of its pairs there, and are paired in the
    cells.  So what moves grows with the fans and the known pairs, not with the pairs of fans.
    """
    blocks = max(LEAST_BLOCKS, math.ceil(fans.count() / FAN_BLOCK))
    tasks = blocks * (blocks + 1) // 8
    block = lambda user: F.pmod(F.xxhash64(user), F.lit(blocks)).cast("int")
    own, details = block("user_id"), [c for c in known.columns if c not in ("a", "b")]
    known = materialize(known, "known-pairs")

    first = block("a") <= block("b")
    at, other = F.when(first, F.col("a")).otherwise(F.col("b")), F.when(first, F.col("b")).otherwise(F.col("a"))
    note = F.struct(other.alias("other"), F.struct(*details).alias("note"))
    notes = known.groupBy(at.alias("user_id"), block(other).alias("column")).agg(F.map_from_entries(F.collect_list(note)).alias("notes"))

    one = fans.select("user_id", F.struct("*").alias("one"), own.alias("row"), F.explode(F.sequence(own, F.lit(blocks - 1))).alias("column"))
    one = one.join(notes, ["user_id", "column"], "left").drop("user_id")
    two = fans.select(F.struct("*").alias("two"), F.explode(F.sequence(F.lit(0), own)).alias("row"), own.alias("column"))
    met = one.repartition(tasks, "row", "column").join(two.repartition(tasks, "row", "column").hint("shuffle_hash"), ["row", "column"])
    met = met.where("one.hubs & two.hubs != 0 and (row < column or one.user_id < two.user_id)")
    met = met.withColumn("note", F.try_element_at("notes", F.col("two.user_id"))).select(
        F.least("one.user_id", "two.user_id").alias("a"), F.greatest("one.user_id", "two.user_id").alias("b"), "one", "two", "note.*"
    )
    hubs = lambda user: fans.select(F.col("user_id").alias(user), F.col("hubs").alias(f"hubs_{user}"))
    apart = known.join(hubs("a"), "a", "left").join(hubs("b"), "b", "left").where("coalesce(hubs_a & hubs_b, 0) = 0")
    return met.unionByName(apart.select("a", "b", *details), allowMissingColumns=True)


def _counts_with_hubs(known: DataFrame, listed: DataFrame, hubs: Sequence[int]) -> DataFrame:
    """``known(a, b, n, ...)``, counted without ``hubs``, with the pairs and counts that those add."""
    fans = listed.where(F.col("friend_id").isin(hubs)).groupBy("user_id").agg(F.sum(hub_bit(hubs)).alias("hubs"))
    shared = F.coalesce(F.bit_count(F.col("one.hubs").bitwiseAND(F.col("two.hubs"))), F.lit(0))
    pairs = with_hub_pairs(known, materialize(fans, "hubs-of-users"))
    return pairs.withColumn("n", F.coalesce("n", F.lit(0)) + shared).drop("one", "two").where("n > 0")


def mutual_friend_counts(listed: DataFrame, hub_size: int = PAIRED_HUB_SIZE) -> DataFrame:
    """``(user_id, candidate_id, n)`` with ``n = |L(u) & L(c)| >= 1``."""
    hubs = largest_hubs(listed, hub_size)
    counts = common_friend_counts(listed.where(~F.col("friend_id").isin(hubs)))
    if hubs:
        counts = _counts_with_hubs(counts, listed, hubs)
    return _directions(counts, F.lit(True), F.lit(True))


def non_friend_candidates(listed: DataFrame, hub_size: int = PAIRED_HUB_SIZE) -> DataFrame:
    """Mutual-friend counts of pairs where the candidate is not in the user's list.

    The lists are checked on the counted pairs, before those are turned into both
    directions, so the check reuses the partitioning of the count.
    """
    hubs = largest_hubs(listed, hub_size)
    if not hubs:
        return _not_listed(common_friend_counts(listed), listed)
    counts = common_friend_counts(listed.where(~F.col("friend_id").isin(hubs))).join(_known_ways(listed), ["a", "b"], "full")
    return _unknown_ways(_counts_with_hubs(counts, listed, hubs))


def _known_ways(listed: DataFrame) -> DataFrame:
    """``(a, b, forward, back)`` for ``a < b``: whether ``a`` lists ``b``, and ``b`` lists ``a``."""
    return listed.groupBy(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")).agg(
        F.bool_or(F.col("user_id") < F.col("friend_id")).alias("forward"),
        F.bool_or(F.col("user_id") > F.col("friend_id")).alias("back"),
    )


def _unknown_ways(counts: DataFrame) -> DataFrame:
    return _directions(counts, ~F.coalesce("forward", F.lit(False)), ~F.coalesce("back", F.lit(False)))


def _not_listed(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """Counts ``(a, b, n)`` in each direction in which the other is not in the user's list."""
    return _unknown_ways(counts.join(_known_ways(listed), ["a", "b"], "left"))


def best_candidates(listed: DataFrame, n: int, hub_size: int = HUB_SIZE, wanted: DataFrame | None = None) -> DataFrame:
    """``(user_id, candidate_id, n, rank)``: each user's first ``n`` non-friends by mutual friends desc, then id asc.

    With ``wanted(user_id)``, distinct, only those users are paired with others and returned.

    Two users who both list a hub are not paired for it.  Pairs with another mutual friend add the hubs that
    both list.  Those with only hubs in common are found by the set of hubs: users who list the same hubs
    have the same ranking of candidates, of which each reads as many as it has friends, and ``n`` more.
    """
    order = [F.col("n").desc(), F.col("candidate_id").asc()]
    hubs = largest_hubs(listed, hub_size)
    if not hubs and wanted is None:
        return top_n_per_key(_not_listed(common_friend_counts(listed), listed), ["user_id"], order, n)

    people = listed.groupBy("user_id").agg(F.count("*").alias("friends"), F.sum(hub_bit(hubs)).alias("hubs"))
    if wanted is not None:
        people = people.join(wanted.select("user_id", F.lit(True).alias("wanted")), "user_id", "left")
    else:
        people = people.withColumn("wanted", F.lit(True))
    people = materialize(people.withColumn("wanted", F.coalesce("wanted", F.lit(False))), "hubs-of-users")
    shared = lambda one, two: F.bit_count(F.col(one).bitwiseAND(F.col(two))).cast("long")

    others = listed.where(~F.col("friend_id").isin(hubs)).join(people, "user_id")
    members = others.select(F.col("friend_id").alias("via_id"), F.struct("user_id", "hubs", "wanted").alias("member"))
    pairs = member_pairs(members, ["via_id"], "member", "one", "two").where("one.wanted and (one.user_id < two.user_id or not two.wanted)")
    ends = [F.least("one.user_id", "two.user_id").alias("a"), F.greatest("one.user_id", "two.user_id").alias("b")]
    counts = pairs.groupBy(*ends).agg((F.count("*") + F.max(shared("one.hubs", "two.hubs"))).alias("n"))
    near = top_n_per_key(_not_listed(counts, listed), ["user_id"], order, n)
    if wanted is not None:
        near = near.join(wanted, "user_id", "left_semi")
    if not hubs:
        return near

    fans = people.where("hubs != 0").withColumn("reads", F.col("friends") + n + 1)
    readers = fans.where("wanted")
    kinds = readers.groupBy("hubs").agg(F.max("reads").alias("reads"))
    first = fans.select(F.col("hubs").alias("their_hubs"), F.col("user_id").alias("candidate_id"))
    first = first.withColumn("place", F.row_number().over(Window.partitionBy("their_hubs").orderBy("candidate_id")))
    meeting = kinds.crossJoin(fans.select(F.col("hubs").alias("their_hubs")).distinct()).withColumn("n", shared("hubs", "their_hubs")).where("n > 0")
    ranking = meeting.join(first, "their_hubs").where("place <= reads").withColumn("place", F.row_number().over(Window.partitionBy("hubs").orderBy(*order)))
    places = readers.select("user_id", "hubs", F.explode(F.sequence(F.lit(1), F.col("reads").cast("int"))).alias("place"))
    far = places.join(ranking.where("place <= reads").select("hubs", "place", "candidate_id", "n"), ["hubs", "place"]).where("user_id != candidate_id")
    far = far.join(listed.select("user_id", F.col("friend_id").alias("candidate_id")), ["user_id", "candidate_id"], "left_anti")
    far = top_n_per_key(far, ["user_id"], order, n)

    columns = ["user_id", "candidate_id", "n"]
    both = near.select(*columns).unionByName(far.select(*columns)).groupBy("user_id", "candidate_id").agg(F.max("n").alias("n"))
    return top_n_per_key(both, ["user_id"], order, n)


def reciprocity_violations(listed: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` listed by the user but not listed back."""
    back = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return listed.join(back, ["user_id", "friend_id"], "left_anti")


def common_friends(listed: DataFrame) -> DataFrame:
    """For each mutually listed pair ``a < b``: ``L(a) & L(b)`` sorted, ``[]`` if empty.

    Each pair scans the list of its endpoint with the smaller degree and probes the
    other endpoint's edges, so the work is the sum of the smaller degrees rather
    than every two-hop path through a hub.
    """
    back = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    mutual = listed.join(back, ["user_id", "friend_id"], "left_semi").where(F.col("user_id") < F.col("friend_id"))
    pairs = mutual.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    deg = listed.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("user_id").alias("user_a"), F.col("d").alias("da"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("d").alias("db"))
    small_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("user_a") < F.col("user_b")))
    oriented = pairs.join(da, "user_a").join(db, "user_b").select(
        "user_a",
        "user_b",
        F.when(small_first, F.col("user_a")).otherwise(F.col("user_b")).alias("scan"),
        F.when(small_first, F.col("user_b")).otherwise(F.col("user_a")).alias("probe"),
    )
    scanned = oriented.join(listed.select(F.col("user_id").alias("scan"), F.col("friend_id").alias("m")), "scan")
    probe = listed.select(F.col("user_id").alias("probe"), F.col("friend_id").alias("m"))
    shared = scanned.join(probe, ["probe", "m"], "left_semi")
    lists = shared.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("m")).alias("common"))
    return pairs.join(lists, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce(F.col("common"), F.array().cast("array<bigint>")).alias("common")
    )


def degrees(undirected: DataFrame) -> DataFrame:
    return undirected.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))


def triangle_counts(undirected: DataFrame, verts: DataFrame) -> DataFrame:
    """Triangles through each vertex, by the degree-ordered wedge method.

    Each edge points from the endpoint of lower (degree, id) rank to the higher, so
    every vertex has at most about sqrt(2E) out-edges and a hub never expands its
    whole neighbourhood; the wedges of a vertex with many out-edges are still split
    over a grid of tasks.  Wedges ``x -> y, x -> z`` closed by ``y -> z`` are the
    triangles, each found once.
    """
    deg = degrees(undirected)
    ranked = (
        undirected.join(deg.select("src", F.col("deg").alias("ds")), "src")
        .join(deg.select(F.col("src").alias("dst"), F.col("deg").alias("dd")), "dst")
    )
    low_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    out = ranked.where(low_first).select(
        F.col("src").alias("x"), F.col("dst").alias("y"), F.struct("dd", "dst").alias("ry")
    )
    wedges = member_pairs(out, ["x"], "y", "y", "z", rank="ry").select("x", "y", "z")
    closing = out.select(F.col("x").alias("y"), F.col("y").alias("z"))
    tri = wedges.join(closing, ["y", "z"], "left_semi")
    per_vertex = (
        tri.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return verts.join(per_vertex, "user_id", "left").select(
        "user_id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )


def recommendations(
    listed: DataFrame, people: DataFrame, n: int = 10, user: str = "user_id", wanted: DataFrame | None = None
) -> DataFrame:
    """Up to ``n`` non-friends per user by mutual friends desc, then id asc.

    Returns one row per row of ``people`` with ``recommendations`` joined by commas
    ('' when there is no candidate).  Lists are cut to ``n`` before collecting.  If ``people``
    are few of all users, giving them as ``wanted`` too leaves the pairs of others uncounted.
    """
    lists = ranked_list(best_candidates(listed, n, wanted=wanted), ["user_id"], "candidate_id", "rank", "recommendations")
    return people.select(F.col(user).alias("user_id")).join(lists, "user_id", "left").select(
        "user_id", F.coalesce(F.col("recommendations"), F.lit("")).alias("recommendations")
    )
