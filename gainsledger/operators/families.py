"""Clients that belong together because they share a PAN or an email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsledger.functions import codes
from gainsledger.sources.store import ensure_checkpoint_dir


def shared_value_links(clients: DataFrame, max_sharers: int) -> DataFrame:
    """Each client linked to the lowest client holding the same PAN or email.

    Values are compared trimmed and without case; blank ones link nobody. A
    value of more than `max_sharers` clients is taken for a placeholder. Such
    values are found with counts that combine before the shuffle, so no task
    gathers their holders.
    """
    held = clients.select("client_id", F.explode(F.array(
        F.struct(F.lit("pan").alias("kind"), codes.code("pan").alias("value")),
        F.struct(F.lit("email").alias("kind"), codes.code("email").alias("value")))).alias("key")
    ).filter(F.col("key.value") != "")
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("sharers"), F.min("client_id").alias("first"))
    shared = shared.filter(F.col("sharers").between(2, max_sharers)).select("key", "first")
    return held.join(shared, "key").filter(F.col("client_id") != F.col("first")).select("client_id", "first").distinct()


def client_families(clients: DataFrame, max_sharers: int = 10) -> DataFrame:
    """Every client with the lowest client id of its family and the family's size.

    Every client points to its lowest known relative. A pass offers each
    link's lower target to both ends and to the clients they point to, then
    lets every pointer skip to the target's own target, so that even a long
    chain of links needs few passes. Passes stop once no pointer moves; each
    is checkpointed, so a lost executor costs one at most.
    """
    ensure_checkpoint_dir(clients.sparkSession)
    links = shared_value_links(clients, max_sharers).checkpoint()
    linked = links.select("client_id").union(links.select("first")).distinct()
    points = linked.select("client_id", F.col("client_id").alias("to")).checkpoint()
    while True:
        a = points.select(F.col("client_id"), F.col("to").alias("a"))
        b = points.select(F.col("client_id").alias("first"), F.col("to").alias("b"))
        ends = links.join(a, "client_id").join(b, "first").filter("a <> b")
        low = F.least("a", "b")
        offers = ends.select(F.inline(F.array(*[F.struct(F.col(c).alias("client_id"), low.alias("to"))
                                                for c in ("client_id", "first", "a", "b")])))
        lower = points.unionByName(offers).groupBy("client_id").agg(F.min("to").alias("to"))
        onward = lower.select(F.col("client_id").alias("to"), F.col("to").alias("further"))
        moved = lower.join(onward, "to").select("client_id", F.col("further").alias("to")).checkpoint()
        changed = moved.join(points, ["client_id", "to"], "left_anti").take(1)
        points = moved
        if not changed:
            break
    family = clients.select("client_id").join(points, "client_id", "left").select(
        "client_id", F.coalesce("to", "client_id").alias("family_id"))
    sizes = family.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    return family.join(sizes, "family_id").select("client_id", "family_id", "members")


# DuckDB statement of the families with the default parameter, over the
# tables as views under their own names: the lowest client within reach.

CLIENT_FAMILIES_SQL = """
WITH RECURSIVE held AS (
  SELECT client_id, 'pan' AS kind, upper(trim(pan)) AS value FROM client_master WHERE trim(pan) <> ''
  UNION ALL SELECT client_id, 'email', upper(trim(email)) FROM client_master WHERE trim(email) <> ''),
ok AS (SELECT *, count(*) OVER (PARTITION BY kind, value) AS n FROM held),
link AS (SELECT DISTINCT x.client_id AS a, y.client_id AS b FROM ok x JOIN ok y USING (kind, value) WHERE x.n BETWEEN 2 AND 10),
reach AS (
  SELECT client_id AS a, client_id AS b FROM client_master
  UNION
  SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b),
f AS (SELECT a AS client_id, min(b) AS family_id FROM reach GROUP BY 1)
SELECT client_id, family_id, count(*) OVER (PARTITION BY family_id) AS members FROM f
"""
