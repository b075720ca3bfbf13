"""Trigger dependency graph: transitive closure and root-cause ranking.

Reachable pairs are found by semi-naive iteration: each round extends only the
pairs discovered in the previous round by one edge, keeps the pairs not seen
before, and stops when a round finds nothing new.  Every round's frontier is
checkpointed to the shared work folder, so lineage stays one round deep and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.operators.topology import dependency_edges
from opslens.session import work_dir


def reachable(edges: DataFrame, starts: DataFrame | None = None, consolidate_every: int = 8) -> DataFrame:
    """All ``(start, reached, hops)`` over one or more edges ``(start, reached)``.

    ``hops`` is the shortest path length; a start never lists itself, so cycles
    end.  With ``starts`` (``start``) only paths from those are followed.  Each
    round's new pairs are checkpointed; the pairs seen so far are the union of
    those checkpoints, re-checkpointed as one table every ``consolidate_every``
    rounds so the plan stays small on long chains.
    """
    work_dir(edges.sparkSession)
    edges = edges.filter(F.col("start") != F.col("reached")).distinct().checkpoint()
    step = edges.select(F.col("start").alias("via"), F.col("reached").alias("next"))

    frontier = edges if starts is None else edges.join(starts, "start", "left_semi")
    frontier = frontier.withColumn("hops", F.lit(1))
    seen = frontier
    hops = 1
    while True:
        hops += 1
        extended = (frontier.select("start", F.col("reached").alias("via"))
                    .join(step, "via")
                    .select("start", F.col("next").alias("reached"))
                    .filter(F.col("start") != F.col("reached"))
                    .distinct()
                    .join(seen.select("start", "reached"), ["start", "reached"], "left_anti")
                    .withColumn("hops", F.lit(hops)))
        frontier = extended.checkpoint()
        if frontier.isEmpty():
            return seen
        seen = seen.unionByName(frontier)
        if hops % consolidate_every == 0:
            seen = seen.checkpoint()


def dependency_closure(triggers: DataFrame, consolidate_every: int = 8) -> DataFrame:
    """All ``(triggerid, upstream_id, hops)`` reachable by one or more edges.

    ``hops`` is the shortest path length; a trigger never lists itself.  Upstream
    ids missing from ``triggers`` are reported but have no edges of their own.
    """
    edges = dependency_edges(triggers).toDF("start", "reached")
    return reachable(edges, consolidate_every=consolidate_every).select(
        F.col("start").alias("triggerid"), F.col("reached").alias("upstream_id"), F.col("hops").cast("int").alias("hops"))


def _cyclic_part(edges: DataFrame) -> DataFrame:
    """The edges left after cutting loose ends until there are none; all cycles are among them."""
    count = None
    while True:
        edges = (edges.join(edges.select(F.col("reached").alias("start")).distinct(), "start", "left_semi")
                 .join(edges.select(F.col("start").alias("reached")).distinct(), "reached", "left_semi")
                 .select("start", "reached").checkpoint())
        left = edges.count()  # read from the checkpoint
        if left in (0, count):
            return edges
        count = left


def _spread(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Give each node (node, value) the largest value of all nodes that reach it."""
    while True:
        sent = edges.join(values, edges["start"] == values["node"]).select(F.col("reached").alias("node"), "value")
        found = values.unionByName(sent).groupBy("node").agg(F.max("value").alias("new"))
        both = values.join(found, "node").select("node", F.col("new").alias("value"),
                                                (~F.col("new").eqNullSafe(F.col("value"))).alias("changed")).checkpoint()
        values = both.select("node", "value")
        if both.where("changed").isEmpty():
            return values


def strong_components(edges: DataFrame) -> DataFrame:
    """Nodes on cycles with their component: ``(node, component)``, the largest node of the component.

    Nodes that reach each other are one component.  A node on no cycle has no row, or
    one with itself.
    Each round colours every node with the largest node that reaches it; what
    reaches back to that node within its colour is one component.
    """
    work_dir(edges.sparkSession)
    core = _cyclic_part(edges.select("start", "reached").where("start <> reached"))
    components = [core.select(F.col("start").alias("node"), F.col("start").alias("component")).limit(0)]
    while not core.isEmpty():
        nodes = core.select("start").union(core.select("reached")).distinct()
        colours = _spread(nodes.select(F.col("start").alias("node"), F.col("start").alias("value")), core)
        start, end = (colours.toDF(name, f"{name}_colour") for name in ("start", "reached"))
        inside = core.join(start, "start").join(end, "reached").where("start_colour = reached_colour")
        backwards = inside.select(F.col("reached").alias("start"), F.col("start").alias("reached")).checkpoint()
        own = colours.select("node", F.when(F.col("node") == F.col("value"), F.col("value")).alias("value"))
        found = _spread(own, backwards).where("value is not null").toDF("node", "component").checkpoint()
        components.append(found)
        done = found.select("node")
        core = _cyclic_part(core.join(done.toDF("start"), "start", "left_anti").join(done.toDF("reached"), "reached", "left_anti"))
    return reduce(DataFrame.unionByName, components)


def root_cause_problems(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Per unresolved problem: how many upstream triggers also have an unresolved problem.

    Triggers that depend on each other in a circle are folded into one node first.
    Only nodes with an unresolved problem are followed upstream, so the pairs grow
    with the open problems, not with all triggers.
    """
    work_dir(triggers.sparkSession)
    open_probs = problems.filter(F.col("r_clock") == 0).select("eventid", "objectid", "clock", "severity")
    edges = dependency_edges(triggers).toDF("start", "reached").checkpoint()
    components = strong_components(edges)
    circles = not components.isEmpty()

    def folded(rows: DataFrame, name: str) -> DataFrame:
        if not circles:
            return rows
        own = components.toDF(name, "component")
        return rows.join(own, name, "left").withColumn(name, F.coalesce("component", name)).drop("component")

    open_triggers = open_probs.select(F.col("objectid").alias("triggerid")).distinct()
    placed = folded(open_triggers.withColumn("node", F.col("triggerid")), "node").checkpoint()
    per_node = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n_open"))
    pairs = reachable(folded(folded(edges, "start"), "reached"), per_node.select(F.col("node").alias("start")))
    above = (pairs.join(per_node.toDF("reached", "n_open"), "reached").groupBy(F.col("start").alias("node"))
             .agg(F.sum("n_open").alias("n_above")))
    upstream = (placed.join(per_node, "node").join(above, "node", "left")
                .select(F.col("triggerid").alias("objectid"),
                        (F.col("n_open") - 1 + F.coalesce("n_above", F.lit(0))).alias("upstream_open")))
    return open_probs.join(upstream, "objectid").select(
        "eventid", "objectid", "clock", "severity", "upstream_open", (F.col("upstream_open") == 0).alias("is_root"))
