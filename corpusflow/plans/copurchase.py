"""People you may know over a co-purchase graph of ``customer``, ``orders`` and
``lineitem``: two customers are friends when they ordered the same part in the same
calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import graph as G
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table


def copurchase_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Listed edges ``(user_id, friend_id)`` of the co-purchase graph (symmetric)."""
    orders = read_table(spark, tables, "orders", "o_orderkey", "o_custkey", "o_orderdate").where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    )
    items = read_table(spark, tables, "lineitem", "l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    bought = (
        items.join(orders, items.l_orderkey == orders.o_orderkey)
        .select(
            F.col("o_custkey").alias("user_id"),
            F.col("l_partkey").alias("part"),
            F.date_trunc("month", F.col("o_orderdate")).alias("month"),
        )
        .distinct()
    )
    pairs = G.member_pairs(bought, ["part", "month"], "user_id", "a", "b").where(F.col("a") < F.col("b"))
    once = pairs.select(F.col("a").alias("user_id"), F.col("b").alias("friend_id")).distinct()
    return G.both_ways(once)


def copurchase_recommendations(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Up to ``n`` co-purchase non-friends per customer, every customer included."""
    people = read_table(spark, tables, "customer", "c_custkey").select(F.col("c_custkey").alias("user_id")).distinct()
    return G.recommendations(materialize(copurchase_edges(spark, tables), "copurchase_edges"), people, n)


COPURCHASE_RECOMMENDATIONS_SQL = """
WITH b AS (
  SELECT DISTINCT o_custkey AS u, l_partkey AS p, year(o_orderdate) AS y, month(o_orderdate) AS mo
  FROM orders JOIN lineitem ON o_orderkey = l_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND o_orderdate IS NOT NULL),
listed AS (SELECT DISTINCT a.u AS user_id, c.u AS friend_id FROM b a JOIN b c
           ON a.p = c.p AND a.y = c.y AND a.mo = c.mo AND a.u <> c.u),
m AS (SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n
      FROM listed a JOIN listed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
      GROUP BY a.user_id, b.user_id),
c AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM listed l WHERE l.user_id = m.user_id AND l.friend_id = m.candidate_id)),
r AS (SELECT user_id, candidate_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, candidate_id) AS k FROM c),
lists AS (SELECT user_id, string_agg(candidate_id::VARCHAR, ',' ORDER BY k) AS recs FROM r WHERE k <= 10
          GROUP BY user_id)
SELECT DISTINCT c_custkey AS user_id, coalesce(lists.recs, '') AS recommendations
FROM customer LEFT JOIN lists ON c_custkey = lists.user_id"""
