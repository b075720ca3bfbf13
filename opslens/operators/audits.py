"""Configuration audits: coverage of planned-work hosts, exports, macros, interfaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.codes import (AVAILABILITY_LABELS, HOST_STATUS_LABELS,
                                     PRIORITY_EXPORT_LABELS, TRIGGER_STATUS_LABELS, decode)
from opslens.functions.text import clean_host_list, sorted_distinct
from opslens.operators.matching import pattern_join
from opslens.operators.topology import host_groups, trigger_hosts, trigger_items

# Column order of the item/trigger export report.
ITEM_TRIGGER_REPORT_COLUMNS = [
    "itemid", "type", "name", "key_", "delay", "istatus", "idescription", "master_itemid",
    "triggerid", "description", "priority", "status", "expression", "recovery_expression",
    "comments"]


def wanted_hosts(work: DataFrame) -> DataFrame:
    """``(work_id, wanted)``: cleaned host names of every planned-work row."""
    return work.select("work_id", F.explode(clean_host_list("host")).alias("wanted")).distinct()


def host_monitoring_status(wanted: DataFrame, hosts: DataFrame) -> DataFrame:
    """Hosts each wanted name finds by case-insensitive substring, with their status."""
    names = wanted.select("wanted").distinct()
    real = hosts.filter(F.col("status").isin(0, 1))
    hits = pattern_join(names.select(F.col("wanted").alias("term"), F.lit("substring").alias("mode")),
                        real.select("hostid", F.col("host").alias("value")))
    newest = F.array_max(F.transform("interfaces", lambda i: F.struct(i["interfaceid"], i["available"])))
    errors = F.filter(F.col("interfaces.error"), lambda e: e.isNotNull() & (e != ""))
    profile = real.select(
        "hostid", "host",
        decode("status", HOST_STATUS_LABELS).alias("status_label"),
        "proxy_hostid", "maintenanceid",
        sorted_distinct(F.filter(F.col("interfaces.ip"), lambda x: x.isNotNull())).alias("ips"),
        decode(newest["available"], AVAILABILITY_LABELS).alias("availability"),
        sorted_distinct(errors).alias("errors"),
        sorted_distinct(F.col("groups.name")).alias("groups"))
    return hits.select(F.col("term").alias("wanted"), "hostid").join(profile, "hostid").select(
        "wanted", "hostid", "host", "status_label", "proxy_hostid", "maintenanceid", "ips",
        "availability", "errors", "groups")


def unmonitored_hosts(wanted: DataFrame, hosts: DataFrame) -> DataFrame:
    """Wanted names equal to no host name ignoring case; a disabled host counts as found."""
    known = hosts.filter(F.col("status").isin(0, 1)).select(F.lower("host").alias("lname")).distinct()
    missing = wanted.join(known, F.lower(wanted["wanted"]) == known["lname"], "left_anti")
    return missing.groupBy("wanted").agg(F.countDistinct("work_id").alias("requests"))


def item_trigger_report(items: DataFrame, triggers: DataFrame) -> DataFrame:
    """Every trigger with each of its items, plus items with no trigger, per owner host.

    One row per (trigger, function item) whose item exists, and one row per
    item that no trigger uses; a trigger on several owners appears under each.
    """
    it = items.select(
        "hostid", "itemid", "type", "name", "key_", "delay",
        F.col("status").alias("istatus"), F.col("description").alias("idescription"),
        "master_itemid")
    tr = triggers.select(
        "triggerid", "description",
        decode("priority", PRIORITY_EXPORT_LABELS).alias("priority"),
        decode("status", TRIGGER_STATUS_LABELS).alias("status"),
        "expression", "recovery_expression", "comments")
    edges = trigger_items(triggers)
    with_triggers = edges.join(it, "itemid").join(tr, "triggerid")
    lonely = it.join(edges.select("itemid").distinct(), "itemid", "left_anti")
    for c in ["triggerid", "description", "priority", "status", "expression",
              "recovery_expression", "comments"]:
        lonely = lonely.withColumn(c, F.lit(None).cast(tr.schema[c].dataType))
    cols = ["hostid"] + ITEM_TRIGGER_REPORT_COLUMNS
    return with_triggers.select(*cols).unionByName(lonely.select(*cols))


MACRO_TOKEN = r"\{\$([^}:]+)(?::[^}]*)?\}"


def undefined_trigger_macros(triggers: DataFrame, items: DataFrame,
                             hosts: DataFrame) -> DataFrame:
    """User macros used in trigger expressions that neither the host nor a linked
    template defines.  Names compare exactly, without context."""
    used = triggers.select(
        "triggerid",
        F.explode(F.array_distinct(F.concat(
            F.regexp_extract_all(F.coalesce("expression", F.lit("")), F.lit(MACRO_TOKEN), 1),
            F.regexp_extract_all(F.coalesce("recovery_expression", F.lit("")), F.lit(MACRO_TOKEN), 1))))
        .alias("mname"))
    on_hosts = used.join(trigger_hosts(triggers, items), "triggerid")
    def_name = lambda m: F.regexp_extract(m["macro"], r"^\{\$([^}:]+)", 1)
    own = hosts.select("hostid", F.explode(F.transform("macros", def_name)).alias("mname"))
    template_macros = hosts.select(F.col("hostid").alias("templateid"),
                                   F.explode(F.transform("macros", def_name)).alias("mname"))
    links = hosts.select("hostid", F.explode("parent_templates.templateid").alias("templateid"))
    inherited = links.join(template_macros, "templateid").select("hostid", "mname")
    defined = own.unionByName(inherited).distinct()
    missing = on_hosts.join(defined, ["hostid", "mname"], "left_anti")
    return missing.select("triggerid", "hostid",
                          F.concat(F.lit("{$"), "mname", F.lit("}")).alias("macro")).distinct()


def interface_availability_summary(hosts: DataFrame) -> DataFrame:
    """Per group and interface type: monitored hosts, those with an unavailable
    interface, and the share.  Hosts are reduced to (host, type) first."""
    monitored = hosts.filter(F.col("status") == 0)
    per_type = (monitored.select("hostid", F.explode("interfaces").alias("i"))
                .groupBy("hostid", F.col("i.type").alias("type"))
                .agg(F.max(F.when(F.col("i.available") == 2, 1).otherwise(0)).alias("bad")))
    groups = host_groups(monitored)
    names = groups.groupBy("groupid").agg(F.min("group_name").alias("name"))
    hg = groups.select("hostid", "groupid").distinct()
    agg = (per_type.join(hg, "hostid").groupBy("groupid", "type")
           .agg(F.count(F.lit(1)).alias("hosts"), F.sum("bad").cast("bigint").alias("unavailable")))
    return agg.join(names, "groupid").select(
        "groupid", "name", "type", "hosts", "unavailable",
        (F.col("unavailable") / F.col("hosts")).alias("share"))


def host_delete_cascade(requests: DataFrame, hosts: DataFrame, items: DataFrame,
                        triggers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete hosts named by exact hostid lookups, their items, and triggers left
    without items.  Returns the deleted ``(kind, id)`` rows and the next hosts,
    items and triggers snapshots."""
    ids = (requests.filter((F.col("entity") == "host") & (F.col("field") == "hostid")
                           & (F.col("mode") == "exact"))
           .select(F.expr("try_cast(trim(term) AS BIGINT)").alias("hostid"))
           .filter(F.col("hostid").isNotNull()).distinct())
    gone_hosts = hosts.select("hostid").join(ids, "hostid", "left_semi")
    gone_items = items.select("itemid", "hostid").join(gone_hosts, "hostid", "left_semi")
    ti = (trigger_items(triggers)
          .join(items.select("itemid", F.lit(True).alias("exists")), "itemid", "left")
          .join(gone_items.select("itemid", F.lit(True).alias("gone")), "itemid", "left"))
    per_trigger = ti.groupBy("triggerid").agg(
        F.bool_and(F.coalesce("gone", F.lit(False)) | F.col("exists").isNull()).alias("all_gone"),
        F.bool_or(F.coalesce("gone", F.lit(False))).alias("any_gone"))
    gone_triggers = per_trigger.filter(F.col("all_gone") & F.col("any_gone")).select("triggerid")
    deleted = (gone_hosts.select(F.lit("host").alias("kind"), F.col("hostid").alias("id"))
               .unionByName(gone_items.select(F.lit("item").alias("kind"), F.col("itemid").alias("id")))
               .unionByName(gone_triggers.select(F.lit("trigger").alias("kind"),
                                                 F.col("triggerid").alias("id"))))
    return (deleted,
            hosts.join(gone_hosts, "hostid", "left_anti"),
            items.join(gone_items.select("itemid"), "itemid", "left_anti"),
            triggers.join(gone_triggers, "triggerid", "left_anti"))


def host_macro_definitions(hosts: DataFrame) -> DataFrame:
    """``(hostid, defs)``: macros defined on each host and on its parent templates.

    Each definition is ``(name, ctx, value, prio)`` with prio 0 for the host's
    own macros and 1 for a template's; the list is bounded by the macros of
    one host and its templates.
    """
    def defs(col: str, prio: int) -> Column:
        return F.transform(col, lambda m: F.struct(
            F.regexp_extract(m["macro"], r"^\{\$([^:}]*)", 1).alias("name"),
            F.regexp_extract(m["macro"], r"^\{\$[^:}]*:(.*)\}$", 1).alias("ctx"),
            m["value"].alias("value"), F.lit(prio).alias("prio")))
    own = hosts.select("hostid", F.explode(defs("macros", 0)).alias("d"))
    template_defs = hosts.select(F.col("hostid").alias("templateid"), F.explode(defs("macros", 1)).alias("d"))
    links = hosts.select("hostid", F.explode("parent_templates.templateid").alias("templateid"))
    inherited = links.join(template_defs, "templateid").select("hostid", "d")
    return own.unionByName(inherited).groupBy("hostid").agg(F.collect_list("d").alias("defs"))


def substitute_macros(text: Column, defs: Column) -> Column:
    """Replace each ``{$NAME}`` / ``{$NAME:ctx}`` token with its value from ``defs``.

    A definition with the same context wins over a context-free one, and the
    host's own definition over a template's; undefined macros stay as written.
    """
    token = r"\{\$[^}]*\}"
    tokens = F.regexp_extract_all(text, F.lit(f"({token})"), 1)
    pieces = F.split(text, token, -1)

    def value_of(tok: Column) -> Column:
        name = F.regexp_extract(tok, r"^\{\$([^:}]*)", 1)
        ctx = F.regexp_extract(tok, r"^\{\$[^:}]*:(.*)\}$", 1)
        found = F.filter(defs, lambda d: (d["name"] == name) & ((d["ctx"] == ctx) | (d["ctx"] == "")))
        ranked = F.array_sort(F.transform(found, lambda d: F.struct(
            (d["ctx"] != ctx).alias("generic"), d["prio"].alias("prio"), d["value"].alias("value"))))
        return F.when(F.size(found) > 0, F.coalesce(F.get(ranked, 0)["value"], F.lit(""))).otherwise(tok)

    replaced = F.transform(tokens, value_of)
    joined = F.zip_with(pieces, F.concat(replaced, F.array(F.lit(""))),
                        lambda p, r: F.concat(p, F.coalesce(r, F.lit(""))))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(joined, ""))


def trigger_macro_expansion(triggers: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Trigger texts with user macros replaced by the values their hosts see."""
    defs = host_macro_definitions(hosts)
    empty = F.array().cast("array<struct<name:string,ctx:string,value:string,prio:int>>")
    rows = (trigger_hosts(triggers, items)
            .join(triggers.select("triggerid", "description", "expression", "recovery_expression",
                                  "comments"), "triggerid")
            .join(defs, "hostid", "left")
            .withColumn("defs", F.coalesce("defs", empty)))
    return rows.select(
        "triggerid", "hostid",
        *[substitute_macros(F.col(c), F.col("defs")).alias(c)
          for c in ["description", "expression", "recovery_expression", "comments"]])
