"""Jobs over ``friend_lists``: adjacency lines ``USER<TAB>FRIEND,FRIEND,...``.

Every job parses the lines once (invalid lines are set aside, never fatal), builds
the listed edges ``u -> f`` for ``f`` in ``L(u)``, and runs the graph operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import graph as GF
from corpusflow.operators import graph as G
from corpusflow.operators import graph_iterative as GI
from corpusflow.operators.keyed import ranked_list, top_n_per_key
from corpusflow.operators.random_walks import random_walk_scores
from corpusflow.operators.reach import reach
from corpusflow.session import materialize, work_folder
from corpusflow.sources import text_folders as io
from corpusflow.sources.tables import read_table


def parsed_lists(spark: SparkSession, tables: str) -> DataFrame:
    return G.parse_lists(read_table(spark, tables, "friend_lists", "list_id", "shard", "line"))


def valid(spark: SparkSession, tables: str) -> DataFrame:
    return G.valid_lists(parsed_lists(spark, tables))


def listed(spark: SparkSession, tables: str) -> DataFrame:
    return G.listed_edges(valid(spark, tables))


def graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(undirected edges, vertices)`` of the friendship graph."""
    ok = valid(spark, tables)
    edges = G.listed_edges(ok)
    return G.undirected_edges(edges), G.vertices(ok, edges)


def adjacency_load(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Typed ``(list_id, user_id, friends)`` of valid lines; invalid lines go to a
    Parquet quarantine ``(list_id, shard, text)`` written to ``quarantine``."""
    parsed = parsed_lists(spark, tables)
    out = quarantine or work_folder(spark, "adjacency_quarantine")
    G.quarantined_lists(parsed).write.mode("errorifexists").parquet(out)
    return G.valid_lists(parsed)


def friend_graph_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """One sorted friend list per user, merged over lines and shards."""
    return G.normalized_lists(valid(spark, tables))


def friend_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct friends per user with a valid line."""
    friends = valid(spark, tables).select("user_id", F.explode_outer("friends").alias("friend")).where("friend is null or friend != user_id")
    listed_users = valid(spark, tables).select("user_id").distinct()
    degrees = friends.distinct().groupBy("user_id").agg(F.count("friend").alias("degree"))
    return listed_users.join(degrees, "user_id", "left").select("user_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def friends_of_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Every two-hop path ``user -> via <- candidate`` between different users."""
    return G.friends_of_friends(listed(spark, tables))


def mutual_friend_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Common-friend counts of every ordered pair of users sharing a friend."""
    return G.mutual_friend_counts(materialize(listed(spark, tables), "friend_edges"))


def non_friend_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Common-friend counts of pairs where the candidate is not yet listed."""
    return G.non_friend_candidates(materialize(listed(spark, tables), "friend_edges"))


def common_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Shared friends of every mutually listed pair."""
    return G.common_friends(listed(spark, tables))


def reciprocity_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Friendships listed in one direction only."""
    return G.reciprocity_violations(listed(spark, tables))


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Triangles each vertex belongs to."""
    undirected, verts = graph(spark, tables)
    return G.triangle_counts(materialize(undirected, "friend_graph"), verts)


def friend_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected groups, each labelled by its smallest user id."""
    undirected, verts = graph(spark, tables)
    return GI.connected_components(undirected, verts)


def degrees_of_separation(spark: SparkSession, tables: str, source: int = 1) -> DataFrame:
    """Hop distance from ``source`` to every reachable vertex."""
    undirected, verts = graph(spark, tables)
    return GI.hop_distances(undirected, verts, source)


def friend_reach(spark: SparkSession, tables: str, most_hops: int = 4) -> DataFrame:
    """About how many people each user reaches within one to ``most_hops`` steps of friendship."""
    undirected, verts = graph(spark, tables)
    return reach(undirected, verts, most_hops)


def friend_pagerank(spark: SparkSession, tables: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every vertex of the undirected friendship graph."""
    undirected, verts = graph(spark, tables)
    return GI.pagerank(undirected, verts, damping)


def k_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Core number of every vertex."""
    undirected, verts = graph(spark, tables)
    return GI.core_numbers(undirected, verts)


def community_labels(spark: SparkSession, tables: str, rounds: int = 10) -> DataFrame:
    """Friend communities by label propagation: ``(user_id, community)``."""
    undirected, verts = graph(spark, tables)
    return GI.label_propagation(undirected, verts, rounds)


def friend_recommendations(spark: SparkSession, tables: str, output: str | None = None, n: int = 10) -> DataFrame:
    """People you may know, written as ``USER<TAB>id,id,...`` lines.

    Invalid adjacency lines are skipped; every user with a valid line gets a line,
    empty after the tab when there is nothing to recommend.
    """
    ok = valid(spark, tables)
    edges = materialize(G.listed_edges(ok), "friend_edges")
    recs = G.recommendations(edges, G.users(ok), n)
    out = output or work_folder(spark, "friend_recommendations")
    io.write_kv(recs, "user_id", "recommendations", out)
    kv = io.read_kv(spark, out)
    return kv.select(F.col("key").cast("long").alias("user_id"), F.col("value").alias("recommendations"))


def friend_recommendation_recall(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """How many hidden friends each user gets recommended: ``(user_id, hidden, found)``.

    A tenth of the listed friendships is hidden, those whose ids end in digits that add up to 0 or
    10; recommendations come from the rest.
    """
    ids = (F.col("user_id") % 10 + F.col("friend_id") % 10) % 10
    edges = materialize(listed(spark, tables).withColumn("hidden", ids == 0), "friend_edges")
    best = G.best_candidates(edges.where("not hidden").drop("hidden"), n)
    found = best.select("user_id", F.col("candidate_id").alias("friend_id"), F.lit(1).alias("found"))
    hidden = edges.where("hidden").join(found, ["user_id", "friend_id"], "left")
    return hidden.groupBy("user_id").agg(F.count("*").alias("hidden"), F.count("found").alias("found"))


def random_walk_recommendations(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` non-friends that random walks from each user meet most: ``(user_id, recommendations)``.

    Unlike mutual friends, walks also find people further away, and a friend shared with a hub counts
    little.  Every user with a valid line has a row, '' if walks meet nobody new.
    """
    ok = valid(spark, tables)
    edges, people = materialize(G.listed_edges(ok), "friend_edges"), materialize(G.users(ok), "users")
    scores = random_walk_scores(edges.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")), people)
    candidates = scores.withColumnRenamed("at", "friend_id").where("user_id <> friend_id").join(edges, ["user_id", "friend_id"], "left_anti")
    candidates = candidates.join(people.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    best = top_n_per_key(candidates, ["user_id"], [F.col("score").desc(), F.col("friend_id").asc()], n)
    lists = ranked_list(best, ["user_id"], "friend_id", "rank", "recommendations")
    return people.join(lists, "user_id", "left").select("user_id", F.coalesce("recommendations", F.lit("")).alias("recommendations"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LISTS_SQL = rf"""
trimmed AS (
  SELECT list_id, shard, line, regexp_replace(line, '{GF.EDGE_JUNK}', '', 'g') AS t FROM friend_lists),
parsed AS (
  SELECT list_id, shard, line,
         regexp_matches(t, '{GF.ADJACENCY_LINE}') AS shaped,
         TRY_CAST(regexp_extract(t, '{GF.ADJACENCY_LINE}', 1) AS BIGINT) AS user_id,
         list_transform(list_filter(string_split(regexp_extract(t, '{GF.ADJACENCY_LINE}', 2), ','),
                                    lambda x: trim(x) <> ''),
                        lambda x: TRY_CAST(trim(x) AS BIGINT)) AS friends
  FROM trimmed),
valid AS (
  SELECT list_id, user_id, friends FROM parsed
  WHERE shaped AND user_id IS NOT NULL AND len(list_filter(friends, lambda x: x IS NULL)) = 0),
users AS (SELECT DISTINCT user_id FROM valid),
listed AS (
  SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM valid)
  WHERE user_id <> friend_id)"""

ADJACENCY_LOAD_SQL = f"WITH {_LISTS_SQL} SELECT list_id, user_id, friends FROM valid"

FRIEND_GRAPH_NORMALIZE_SQL = f"""WITH {_LISTS_SQL}
SELECT u.user_id, coalesce(list_sort(list(l.friend_id) FILTER (WHERE l.friend_id IS NOT NULL)), []::BIGINT[]) AS friends
FROM users u LEFT JOIN listed l USING (user_id) GROUP BY u.user_id"""

FRIEND_DEGREES_SQL = f"""WITH {_LISTS_SQL}
SELECT u.user_id, count(l.friend_id)::BIGINT AS degree FROM users u LEFT JOIN listed l USING (user_id)
GROUP BY u.user_id"""

FRIENDS_OF_FRIENDS_SQL = f"""WITH {_LISTS_SQL}
SELECT a.user_id, b.user_id AS candidate_id, a.friend_id AS via_id
FROM listed a JOIN listed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id"""

MUTUAL_FRIEND_COUNTS_SQL = f"""WITH {_LISTS_SQL}
SELECT a.user_id, b.user_id AS candidate_id, count(*)::BIGINT AS n
FROM listed a JOIN listed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id"""

NON_FRIEND_CANDIDATES_SQL = f"""WITH {_LISTS_SQL},
m AS (SELECT a.user_id, b.user_id AS candidate_id, count(*)::BIGINT AS n
      FROM listed a JOIN listed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
      GROUP BY a.user_id, b.user_id)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.user_id = m.user_id AND l.friend_id = m.candidate_id)"""

COMMON_FRIENDS_SQL = f"""WITH {_LISTS_SQL},
pairs AS (SELECT a.user_id AS user_a, a.friend_id AS user_b FROM listed a
          JOIN listed b ON a.user_id = b.friend_id AND a.friend_id = b.user_id WHERE a.user_id < a.friend_id),
shared AS (SELECT p.user_a, p.user_b, x.friend_id AS m FROM pairs p
           JOIN listed x ON x.user_id = p.user_a JOIN listed y ON y.user_id = p.user_b AND y.friend_id = x.friend_id)
SELECT p.user_a, p.user_b,
       coalesce(list_sort(list(s.m) FILTER (WHERE s.m IS NOT NULL)), []::BIGINT[]) AS common
FROM pairs p LEFT JOIN shared s USING (user_a, user_b) GROUP BY p.user_a, p.user_b"""

RECIPROCITY_VIOLATIONS_SQL = f"""WITH {_LISTS_SQL}
SELECT a.user_id, a.friend_id FROM listed a
WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.user_id = a.friend_id AND b.friend_id = a.user_id)"""

_UNDIRECTED_SQL = """
und AS (SELECT user_id AS src, friend_id AS dst FROM listed UNION SELECT friend_id, user_id FROM listed),
verts AS (SELECT user_id FROM users UNION SELECT friend_id FROM listed)"""

TRIANGLE_COUNTS_SQL = f"""WITH {_LISTS_SQL}, {_UNDIRECTED_SQL},
tri AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM und a JOIN und b ON a.src = b.src AND a.dst < b.dst
        JOIN und c ON c.src = a.dst AND c.dst = b.dst),
per AS (SELECT x AS user_id, count(*) AS k FROM tri GROUP BY x)
SELECT v.user_id, coalesce(per.k, 0)::BIGINT AS triangles FROM verts v LEFT JOIN per USING (user_id)"""

FRIEND_RECOMMENDATIONS_SQL = f"""WITH {_LISTS_SQL},
m AS (SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n
      FROM listed a JOIN listed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
      GROUP BY a.user_id, b.user_id),
c AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM listed l WHERE l.user_id = m.user_id AND l.friend_id = m.candidate_id)),
r AS (SELECT user_id, candidate_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, candidate_id) AS k FROM c),
lists AS (SELECT user_id, string_agg(candidate_id::VARCHAR, ',' ORDER BY k) AS recs FROM r WHERE k <= 10
          GROUP BY user_id)
SELECT u.user_id, coalesce(lists.recs, '') AS recommendations FROM users u LEFT JOIN lists USING (user_id)"""


FRIEND_RECOMMENDATION_RECALL_SQL = f"""WITH {_LISTS_SQL},
h AS (SELECT *, (user_id % 10 + friend_id % 10) % 10 = 0 AS hidden FROM listed), k AS (SELECT * FROM h WHERE NOT hidden),
m AS (SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n FROM k a JOIN k b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
      GROUP BY ALL),
r AS (SELECT m.user_id, candidate_id AS friend_id FROM m ANTI JOIN k ON k.user_id = m.user_id AND k.friend_id = m.candidate_id
      QUALIFY row_number() OVER (PARTITION BY m.user_id ORDER BY n DESC, candidate_id) <= 10)
SELECT h.user_id, count(*)::BIGINT AS hidden, count(r.user_id)::BIGINT AS found
FROM h LEFT JOIN r USING (user_id, friend_id) WHERE hidden GROUP BY h.user_id"""
