"""Graph operators on small hand-built adjacency lines, checked by brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.operators import graph as G
from corpusflow.operators import graph_iterative as GI
from corpusflow.plans import friends

from conftest import rows

# Adjacency lines of a made-up graph, with the defects exported lists carry: a user
# on two lines, a repeated id, a self-loop, a one-sided listing, spaces, a trailing
# comma and CR, an empty list and junk lines.
LINES = [
    "1\t2,3",
    "2\t1,3,4,10",
    "3\t1,2,4,9",
    "4\t2,3",
    "5\t",
    "6\t7",
    "7\t6",
    "9\t3",
    "10\t2",
    " 11\t12, 13,\r",
    "11\t11,12",
    "12\t11",
    "13\t11,14",
    "user_id\tfriends",
    "x\ty",
    "7 8,9",
    "",
    "15\t99999999999999999999",
]


@pytest.fixture
def lines(spark):
    rows = [(i, "part-r-00000", line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "list_id long, shard string, line string")


def lists_of(lines_):
    out = defaultdict(set)
    for line in lines_:
        t = line.lstrip(" ").rstrip(" \r")
        user, sep, rest = t.partition("\t")
        if not sep or not user.isdigit():
            continue
        items = [x.strip() for x in rest.split(",") if x.strip()]
        if not all(x.isdigit() and int(x) < 2**63 for x in items):
            continue
        out[int(user)] |= {int(x) for x in items if int(x) != int(user)}
    return out


def test_parse_and_quarantine(spark, lines):
    parsed = G.parse_lists(lines)
    ok, bad = G.valid_lists(parsed), G.quarantined_lists(parsed)
    assert ok.count() + bad.count() == len(LINES)
    assert {r.text for r in bad.collect()} == {"user_id\tfriends", "x\ty", "7 8,9", "", "15\t99999999999999999999"}
    row = ok.where("list_id = 9").first()
    assert (row.user_id, row.friends) == (11, [12, 13])


def test_recommendations_example(spark, lines):
    ok = G.valid_lists(G.parse_lists(lines))
    recs = {r.user_id: r.recommendations for r in G.recommendations(G.listed_edges(ok), G.users(ok)).collect()}
    lists = lists_of(LINES)
    assert set(recs) == set(lists)
    for u, got in recs.items():
        scores = {c: len(lists[u] & lists[c]) for c in lists if c != u and c not in lists[u]}
        best = sorted((c for c, m in scores.items() if m >= 1), key=lambda c: (-scores[c], c))[:10]
        assert got == ",".join(map(str, best)), u


@pytest.mark.parametrize("hub_size", [3, 8, 15])
def test_candidates_through_hubs_equal_counting_all_pairs(spark, hub_size):
    """Users list some hubs, each other and few others; hubs are counted without pairing their members."""
    draw = np.random.default_rng(3)
    lists = {u: {int(f) for f in {*draw.integers(0, 60, 3), *draw.choice(5, draw.integers(0, 4))}} - {u} for u in range(60)}
    listed = spark.createDataFrame([(u, f) for u, some in lists.items() for f in some], "user_id long, friend_id long")
    got = {(r.user_id, r["rank"]): (r.candidate_id, r.n) for r in G.best_candidates(listed, 4, hub_size).collect()}
    want = {}
    for u, some in lists.items():
        scores = [(-len(some & lists[c]), c) for c in lists if c != u and c not in some and some & lists[c]]
        want |= {(u, k + 1): (c, -m) for k, (m, c) in enumerate(sorted(scores)[:4])}
    assert got == want


@pytest.fixture
def paired_groups(monkeypatch):
    """Sizes of the largest groups whose members are joined with each other."""
    sizes, join = [], G.member_pairs

    def member_pairs(members, group, *rest, **more):
        sizes.append(members.groupBy(*group).count().agg(F.max("count")).first()[0] or 0)
        return join(members, group, *rest, **more)

    monkeypatch.setattr(G, "member_pairs", member_pairs)
    return sizes


def _lists_with_hubs():
    draw = np.random.default_rng(5)
    return {u: {int(f) for f in {*draw.integers(0, 60, 3), *draw.choice(4, draw.integers(0, 4), replace=False)}} - {u} for u in range(60)}


@pytest.mark.parametrize("known", [True, False])
def test_pairs_through_hubs_are_counted_without_joining_their_lists(spark, paired_groups, known):
    lists = _lists_with_hubs()
    listed = spark.createDataFrame([(u, f) for u, some in lists.items() for f in some], "user_id long, friend_id long")
    got = rows((G.mutual_friend_counts if known else G.non_friend_candidates)(listed, hub_size=12))
    pairs = [(u, c, len(lists[u] & lists[c])) for u, c in itertools.permutations(lists, 2) if known or c not in lists[u]]
    assert got == rows([p for p in pairs if p[2]]) and max(paired_groups) <= 12


def test_two_hop_with_split_groups(spark, lines):
    ok = G.valid_lists(G.parse_lists(lines))
    listed = G.listed_edges(ok)
    by_via = listed.select(F.col("friend_id").alias("via_id"), "user_id")
    small = {tuple(r) for r in G.member_pairs(by_via, ["via_id"], "user_id", "a", "b", split=1).collect()}
    plain = {tuple(r) for r in G.member_pairs(by_via, ["via_id"], "user_id", "a", "b").collect()}
    lists = lists_of(LINES)
    want = {(m, u, c) for u, c in itertools.permutations(lists, 2) for m in lists[u] & lists[c]}
    assert small == plain == want


def _undirected(lists):
    adj = defaultdict(set)
    for u, fs in lists.items():
        adj[u]
        for f in fs:
            adj[u].add(f)
            adj[f].add(u)
    return adj


def test_iterative_against_brute_force(spark, sf001):
    undirected, verts = friends.graph(spark, sf001)
    adj = defaultdict(set)
    for r in undirected.collect():
        adj[r.src].add(r.dst)
    vs = [r.user_id for r in verts.collect()]
    for v in vs:
        adj[v]
    comp = {r.user_id: r.component for r in GI.connected_components(undirected, verts).collect()}
    seen = {}
    for v in sorted(vs):
        if v in seen:
            continue
        stack, members = [v], []
        seen[v] = v
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj[x]:
                if y not in seen:
                    seen[y] = v
                    stack.append(y)
    assert comp == seen

    dist = {r.user_id: r.distance for r in GI.hop_distances(undirected, verts, 1).collect()}
    want, frontier, d = {1: 0}, [1], 0
    while frontier:
        d += 1
        nxt = [y for x in frontier for y in adj[x] if y not in want]
        for y in nxt:
            want.setdefault(y, d)
        frontier = list(dict.fromkeys(nxt))
    assert dist == want

    core = {r.user_id: r.core for r in GI.core_numbers(undirected, verts).collect()}
    deg = {v: len(adj[v]) for v in vs}
    left, k, want_core = set(vs), 0, {}
    while left:
        v = min(left, key=lambda x: deg[x])
        k = max(k, deg[v])
        want_core[v] = k
        left.remove(v)
        for y in adj[v]:
            if y in left:
                deg[y] -= 1
    assert core == want_core

    ranks = {r.user_id: r.rank for r in GI.pagerank(undirected, verts).collect()}
    n = len(vs)
    pr = {v: 1.0 / n for v in vs}
    for _ in range(300):
        dangling = sum(pr[v] for v in vs if not adj[v])
        pr = {v: 0.15 / n + 0.85 * (sum(pr[u] / len(adj[u]) for u in adj[v]) + dangling / n) for v in vs}
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    assert all(abs(ranks[v] - pr[v]) / pr[v] < 1e-4 for v in vs)


@pytest.mark.parametrize("job", [GI.core_numbers, GI.pagerank, GI.label_propagation])
def test_edges_are_dealt_out_once_for_all_rounds(spark, monkeypatch, job):
    read, pin = [], GI.Rounds.pin
    monkeypatch.setattr(GI.Rounds, "pin", lambda self, df, *rest, **more: read.append(df.inputFiles()) or pin(self, df, *rest, **more))
    undirected = G.undirected_edges(spark.range(9).selectExpr("id user_id", "id + 1 friend_id"))
    job(undirected, undirected.selectExpr("src user_id").distinct())
    assert len(read) > 4 and not [f for files in read[2:] for f in files if "/t00000/" in f]


def test_core_numbers_of_a_clique_with_a_tail_and_a_lone_user(spark):
    listed = [(a, b) for a in range(5) for b in range(a)] + [(k, k + 1) for k in range(4, 12)]
    undirected = G.undirected_edges(spark.createDataFrame(listed, "user_id long, friend_id long"))
    got = GI.core_numbers(undirected, spark.range(14).withColumnRenamed("id", "user_id"))
    assert rows(got) == rows([(k, 4 if k < 5 else int(k < 13)) for k in range(14)])


def test_triangles_and_common_friends_small(spark, lines):
    ok = G.valid_lists(G.parse_lists(lines))
    listed = G.listed_edges(ok)
    und = G.undirected_edges(listed)
    verts = G.vertices(ok, listed)
    lists = lists_of(LINES)
    adj = _undirected(lists)
    tri = {r.user_id: r.triangles for r in G.triangle_counts(und, verts).collect()}
    want = {v: sum(1 for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a]) for v in adj}
    assert tri == want
    common = {(r.user_a, r.user_b): r.common for r in G.common_friends(listed).collect()}
    want_common = {
        (a, b): sorted(lists[a] & lists[b])
        for a in lists for b in lists if a < b and b in lists[a] and a in lists.get(b, set())
    }
    assert common == want_common


def test_community_labels_stay_in_component(spark, sf001):
    undirected, verts = friends.graph(spark, sf001)
    comp = {r.user_id: r.component for r in GI.connected_components(undirected, verts).collect()}
    labels = {r.user_id: r.community for r in GI.label_propagation(undirected, verts).collect()}
    assert set(labels) == set(comp)
    assert all(comp[labels[v]] == comp[v] for v in labels)
    lonely = {r.user_id for r in verts.join(undirected.withColumnRenamed("src", "user_id"), "user_id", "left_anti").collect()}
    assert all(labels[v] == v for v in lonely)


def test_reach_is_within_five_percent(spark, sf001):
    undirected, verts = friends.graph(spark, sf001)
    near: dict[int, set[int]] = {r.user_id: {r.user_id} for r in verts.collect()}
    for r in undirected.collect():
        near[r.src].add(r.dst)
    want, seen = {}, {v: {v} for v in near}
    for hops in range(1, 5):
        seen = {v: set().union(*(near[u] for u in some)) for v, some in seen.items()}
        want |= {(v, hops): len(some) for v, some in seen.items()}
    got = {(r.user_id, r.hops): r.reach for r in friends.friend_reach(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for hops in range(1, 5):
        close = [abs(got[k] - want[k]) <= 0.05 * want[k] for k in want if k[1] == hops]
        assert sum(close) >= 0.99 * len(close)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_random_walks_find_nine_tenths_of_the_best(spark, request, tables):
    """Against the exact shares of all users, found by many steps over the whole graph."""
    folder = request.getfixturevalue(tables)
    ok = friends.valid(spark, folder)
    people = [r.user_id for r in G.users(ok).collect()]
    edges = [(r.user_id, r.friend_id) for r in G.listed_edges(ok).collect()]
    number = {v: k for k, v in enumerate(dict.fromkeys(people + [f for _, f in edges]))}
    step = np.zeros((len(number), len(number)))
    for u, f in edges:
        step[number[u], number[f]] = 1
    known = step[: len(people), : len(people)] + np.eye(len(people)) > 0
    step /= np.maximum(step.sum(1, keepdims=True), 1)
    shares = np.linalg.inv(np.eye(len(number)) - 0.85 * step)[: len(people)]
    shares /= shares.sum(1, keepdims=True)
    shares = np.where(known, 0, shares[:, : len(people)])
    got = {r.user_id: [int(x) for x in r.recommendations.split(",") if x] for r in friends.random_walk_recommendations(spark, folder).collect()}
    assert got.keys() == set(people) and all(len(set(x)) == len(x) <= 10 for x in got.values())
    listed = [shares[number[u], number[c]] for u, some in got.items() for c in some]
    assert min(listed) > 0 and sum(listed) >= 0.9 * np.sort(shares, 1)[:, -10:].sum()
