"""Bridges of the monitoring topology: trigger -> item -> host -> group.

Triggers carry their item references in ``functions``, hosts carry their
groups in ``groups``.  These helpers unnest them into narrow edge tables so
that jobs join on plain keys and Catalyst can prune the wide columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trigger_items(triggers: DataFrame) -> DataFrame:
    """Distinct ``(triggerid, itemid)`` edges from each trigger's functions."""
    return triggers.select(
        "triggerid", F.explode(F.array_distinct(F.col("functions.itemid"))).alias("itemid")
    ).filter(F.col("itemid").isNotNull())


def trigger_hosts(triggers: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(triggerid, hostid)``: the hosts of a trigger's function items."""
    return (trigger_items(triggers)
            .join(items.select("itemid", "hostid"), "itemid")
            .select("triggerid", "hostid").distinct())


def host_groups(hosts: DataFrame) -> DataFrame:
    """``(hostid, groupid, group_name)`` for every group listed on a host."""
    return hosts.select("hostid", F.explode("groups").alias("g")).select(
        "hostid", F.col("g.groupid").alias("groupid"), F.col("g.name").alias("group_name")
    ).distinct()


def host_group_sets(hosts: DataFrame) -> DataFrame:
    """``(hostid, groupids)``: the distinct groups of each host that has any, in one array."""
    return host_groups(hosts).where("groupid IS NOT NULL").groupBy("hostid").agg(
        F.collect_set("groupid").alias("groupids"))


def dependency_edges(triggers: DataFrame) -> DataFrame:
    """Distinct ``(triggerid, upstream_id)`` edges, one hop."""
    return triggers.select(
        "triggerid", F.explode(F.array_distinct("dependencies")).alias("upstream_id")
    ).filter(F.col("upstream_id").isNotNull())


def first_shared(groupid: Column, some: Column, others: Column) -> Column:
    """Whether a group is the smallest one in both arrays.

    Rows that meet once for every group they share thus count once, without a shuffle of all meetings.
    """
    return (F.size(some) == 1) | (F.size(others) == 1) | (groupid == F.array_min(F.array_intersect(some, others)))


def trigger_events_only(events: DataFrame) -> DataFrame:
    """Trigger events (source 0, object 0), one row per eventid.

    Copies of an event share its eventid and are identical, so a
    ``dropDuplicates`` on the id is exact; it is planned as a partial
    aggregate before the shuffle, so a flood of copies does not skew it.
    """
    return (events.filter((F.col("source") == 0) & (F.col("object") == 0))
            .dropDuplicates(["eventid"]))
