"""Notification actions and the objects they reference.

An action has conditions (which problems it reacts to: hosts, host groups,
triggers) and operations (whom and how it notifies: users, user groups,
media types, scripts), each a list of ``(kind, id)`` references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.operators.topology import host_groups, trigger_hosts


def action_references(actions: DataFrame, refs: DataFrame) -> DataFrame:
    """Actions referencing any ``(kind, id)`` of each request in ``refs``.

    ``refs``: ``(request_id, kind, id)``.  One row per (request, action) with
    where the reference was found (``condition``, ``operation`` or ``both``)
    and the action's conditions and operations nested.  The action side is
    unnested to one row per reference and met with an equi-join on
    ``(kind, id)``.
    """
    def part(col: str, label: str) -> DataFrame:
        return actions.select("actionid", F.inline(col)).withColumn("part", F.lit(label))

    edges = part("conditions", "condition").unionByName(part("operations", "operation"))
    hits = edges.join(refs, ["kind", "id"]).groupBy("request_id", "actionid").agg(
        F.array_sort(F.collect_set("part")).alias("parts"))
    found_in = F.when(F.size("parts") == 2, "both").otherwise(F.get(F.col("parts"), 0))
    return hits.join(actions, "actionid").select(
        "request_id", "actionid", "name", "status", found_in.alias("found_in"),
        "conditions", "operations")


def action_reference_audit(actions: DataFrame, hosts: DataFrame, triggers: DataFrame, users: DataFrame,
                           groups: DataFrame) -> DataFrame:
    """Everything that actions refer to, with those actions and whether it still exists.

    ``present`` is null for kinds that no table lists, such as media types.
    """
    refs = actions.select("actionid", "status", F.inline("conditions")).unionByName(
        actions.select("actionid", "status", F.inline("operations"))).where("kind IS NOT NULL AND id IS NOT NULL")
    found = refs.distinct().groupBy("kind", "id").agg(
        F.array_sort(F.collect_set("actionid")).alias("actionids"),
        F.count_if(F.col("status") == 0).alias("enabled_actions"))
    listed = {"host": hosts.select("hostid"), "hostgroup": host_groups(hosts).select("groupid"),
              "trigger": triggers.select("triggerid"), "user": users.select("userid"),
              "usergroup": groups.select("usrgrpid")}
    there = reduce(DataFrame.unionByName, [
        ids.select(F.lit(kind).alias("kind"), F.col(ids.columns[0]).alias("id")) for kind, ids in listed.items()])
    marked = found.join(there.distinct().withColumn("there", F.lit(True)), ["kind", "id"], "left")
    return marked.select("kind", "id", "actionids", "enabled_actions", F.when(
        F.col("kind").isin(*listed), F.coalesce("there", F.lit(False))).alias("present"))


def _action_targets(actions: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Each action's distinct target users, and whether it reaches them by a medium that they have enabled."""
    media = F.transform(F.filter("operations", lambda o: o["kind"] == "mediatype"), lambda o: o["id"])
    steps = actions.select("actionid", media.alias("media"), F.explode("operations").alias("o")).select(
        "actionid", "media", "o.kind", "o.id")
    members = groups.select(F.col("usrgrpid").alias("id"), F.explode("users.userid").alias("userid")).distinct()
    targets = steps.where("kind = 'user'").select("actionid", "media", F.col("id").alias("userid")).unionByName(
        steps.where("kind = 'usergroup'").join(members, "id").select("actionid", "media", "userid"))
    enabled = users.select("userid", F.transform(
        F.filter("medias", lambda m: m["active"] == 0), lambda m: m["mediatypeid"]).alias("enabled"))
    fits = F.when(F.size("media") == 0, F.size("enabled") > 0).otherwise(F.arrays_overlap("media", "enabled"))
    return targets.where("userid IS NOT NULL").distinct().join(enabled, "userid", "left").select(
        "actionid", "userid", F.coalesce(fits, F.lit(False)).alias("reached"))


def alert_coverage(problems: DataFrame, triggers: DataFrame, items: DataFrame, hosts: DataFrame,
                   actions: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """How many people enabled actions target and reach for every unresolved problem.

    An action fits a trigger when each kind among its conditions has a
    condition that names the trigger, one of its hosts or one of their groups.
    Triggers for which the same conditions hold share one count of actions and
    people, so no trigger carries a list of its actions.
    """
    enabled = actions.where(F.col("status") == 0)
    open_problems = problems.where(F.col("r_clock") == 0).select("eventid", "objectid", "severity")
    firing = open_problems.select("objectid").distinct()
    on_hosts = firing.join(trigger_hosts(triggers, items).withColumnRenamed("triggerid", "objectid"), "objectid")
    in_groups = on_hosts.join(host_groups(hosts), "hostid")
    facts = firing.join(triggers, F.col("objectid") == F.col("triggerid"), "left_semi").select(
        "objectid", F.lit("trigger").alias("kind"), F.col("objectid").alias("id")).unionByName(
        on_hosts.select("objectid", F.lit("host").alias("kind"), F.col("hostid").alias("id"))).unionByName(
        in_groups.select("objectid", F.lit("hostgroup").alias("kind"), F.col("groupid").alias("id")).distinct())
    conditions = enabled.select("actionid", F.inline("conditions")).where("kind IS NOT NULL").distinct()
    kinds = conditions.groupBy("actionid").agg(F.count_distinct("kind").alias("kinds"))
    held = facts.join(conditions.select("kind", "id").distinct(), ["kind", "id"], "left_semi").groupBy("objectid").agg(
        F.array_sort(F.collect_set(F.struct("kind", "id"))).alias("held"))
    sets = held.groupBy("held").agg(F.min("objectid").alias("like"))  # named by one of its triggers
    fitting = sets.select("like", F.inline("held")).join(conditions, ["kind", "id"]).groupBy("like", "actionid").agg(
        F.count_distinct("kind").alias("met")).join(kinds, "actionid").where("met = kinds").select("like", "actionid")
    always = enabled.join(kinds, "actionid", "left_anti")

    people = _action_targets(enabled, users, groups)
    to_all = people.join(always.select("actionid"), "actionid", "left_semi").groupBy("userid").agg(
        F.bool_or("reached").alias("always_reached"))
    # People whom unconditional actions target count once for all problems; sets add only others.
    extra = fitting.join(people, "actionid").groupBy("like", "userid").agg(F.bool_or("reached").alias("reached")).join(
        to_all, "userid", "left").groupBy("like").agg(
        F.count_if(F.col("always_reached").isNull()).alias("targets"),
        F.count_if(F.col("reached") & ~F.coalesce("always_reached", F.lit(False))).alias("reached"))
    counts = sets.join(fitting.groupBy("like").agg(F.count(F.lit(1)).alias("chosen")), "like").join(extra, "like", "left")
    by_trigger = held.join(counts, "held").select("objectid", "chosen", "targets", "reached")
    total = lambda rows, value: rows.select(value).scalar()
    count = lambda column, base: F.coalesce(F.col(column), F.lit(0)) + base
    reached = count("reached", total(to_all, F.count_if("always_reached")))
    return open_problems.join(by_trigger, "objectid", "left").select(
        "eventid", "objectid", "severity",
        count("chosen", total(always, F.count(F.lit(1)))).alias("actions"),
        count("targets", total(to_all, F.count(F.lit(1)))).alias("targets"), reached.alias("reached"),
        (reached == 0).alias("silent"))
