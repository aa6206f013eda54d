"""Connected components and interval chaining.

``connected_components`` labels the nodes of an edge list by alternating two
star contractions: every node's larger neighbours are linked to its least
neighbour, then its smaller ones are.  Paths shorten by labels of labels, so
a chain of n nodes needs about log n rounds, not n.  Both steps take the
least neighbour with an aggregate (combined map-side, so a hub with a third
of all links is reduced before its shuffle) and join it back.  Each round's
edges are written to the shared folder: lineage stays short and a lost
executor recomputes one round.

``bipartite_components`` does the same for nodes linked through shared
attributes, without forming the pairs.

``chain_intervals`` groups intervals that overlap or follow within a gap,
per key, by a sweep over the key's intervals in start order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careerscope.sources.workspace import written


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component_id) for every node of an edge that has two ends: the least node reachable."""
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u <> v")
    pairs = written(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = written(smaller.union(least).distinct(), "edges")
        after = pairs.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                pairs.select("v", "v").distinct())
        before = after


def bipartite_components(nodes: DataFrame, links: DataFrame, node: str, attr: str) -> DataFrame:
    """(node, component_id): the least node id reachable through shared attributes.

    ``nodes`` has one row per node (column ``node``); ``links`` has
    (``node``, ``attr``) rows.  Nodes without links are their own component.
    """
    links = links.select(F.col(node).alias("n"), F.col(attr).alias("a")).distinct()
    hubs = links.groupBy("a").agg(F.min("n").alias("hub"))
    found = connected_components(links.join(hubs, "a"), "n", "hub").withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component_id", node).alias("component_id"))


def chain_intervals(df: DataFrame, keys: list[str], start: str, end: str, gap_days: int, item: str) -> DataFrame:
    """(item, chain_start_item): intervals of a key chained when they overlap or start within ``gap_days``.

    Intervals [s, e] and [s', e'] link when s' <= e + gap and s <= e' + gap;
    the components of this interval graph are runs of the sweep in start
    order that never open a gap wider than ``gap_days`` after the running
    maximum end.  The group id is the least item of the run.  Equal
    intervals of a key are folded before the sweep, so a key with very many
    items is sorted by its distinct intervals only.
    """
    whole = [*keys, start, end]
    folded = df.groupBy(*whole).agg(F.min(item).alias("__least"), F.count("*").alias("__items"))
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_run = prev_end.isNull() | (F.col(start) > F.date_add(prev_end, gap_days))
    marked = folded.withColumn("__new", new_run.cast("int"))
    numbered = marked.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = Window.partitionBy(*keys, "__run")
    runs = numbered.select(*[F.col(c).alias(f"__{c}") for c in whole], F.min("__least").over(g).alias("group_id"),
                           F.sum("__items").over(g).alias("group_size"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in whole]
    return df.join(runs, same).select(item, "group_id", "group_size")
