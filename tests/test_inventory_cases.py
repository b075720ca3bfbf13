"""Lookup matching, coverage audits and profiles on hand-built rows."""

import random

import pytest
from pyspark.sql import functions as F

from builders import host, item, table, trigger
from opslens.operators import audits
from opslens.operators.matching import match_predicate, pattern_join


def test_pattern_join_equals_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abAB-.*1é"
    values = ["".join(rng.choice(alphabet[:-3] + "1é") for _ in range(rng.randint(0, 8)))
              for _ in range(60)] + [None, "", "web1", "web10", "WEB100"]
    terms = [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5))), mode)
             for mode in ["exact", "substring", "prefix", "wildcard"] for _ in range(25)]
    terms += [("web1", "exact"), ("WEB1", "substring"), ("w*1", "wildcard"), ("*", "wildcard")]
    t = spark.createDataFrame([(i, term, mode) for i, (term, mode) in enumerate(terms)],
                              "tid INT, term STRING, mode STRING")
    v = spark.createDataFrame(list(enumerate(values)), "vid INT, value STRING")
    fast = {(r.tid, r.vid) for r in pattern_join(t, v).collect()}
    slow = {(r.tid, r.vid) for r in t.crossJoin(v).filter(
        F.coalesce(match_predicate(F.col("value"), F.col("term"), F.col("mode")), F.lit(False))
    ).collect()}
    assert fast == slow


def _hosts(spark):
    # Made-up hosts and interfaces for the test.
    return table(spark, "hosts", [
        host(1, "web10", groups=[(5, "MSK/Web")],
             interfaces=[dict(interfaceid=1, main=1, type=1, useip=1, ip="10.0.0.1", dns="",
                              port="10050", available=1, error=""),
                         dict(interfaceid=2, main=0, type=2, useip=1, ip="10.0.0.2", dns="",
                              port="161", available=2, error="timeout")]),
        host(2, "db1", status=1, groups=[(6, "DB")]),
        host(3, "Template OS", status=3, groups=[(7, "Templates")])])


def test_substring_coverage_and_whole_name_gaps(spark):
    wanted = spark.createDataFrame([(1, "web1"), (2, "web1"), (2, "DB1")], "work_id BIGINT, wanted STRING")
    status = audits.host_monitoring_status(wanted, _hosts(spark)).collect()
    assert {(r.wanted, r.host) for r in status} == {("web1", "web10"), ("DB1", "db1")}
    web = [r for r in status if r.host == "web10"][0]
    assert web.availability == "2-unavailable" and web.errors == ["timeout"]
    assert web.ips == ["10.0.0.1", "10.0.0.2"] and web.status_label == "monitored"
    missing = {(r.wanted, r.requests) for r in audits.unmonitored_hosts(wanted, _hosts(spark)).collect()}
    assert missing == {("web1", 2)}


def test_undefined_macros_check_host_and_templates(spark):
    hosts = table(spark, "hosts", [
        host(1, "web1", macros=[dict(macro="{$A}", value="1", description="")],
             parent_templates=[dict(templateid=3, name="T")]),
        host(3, "T", status=3, macros=[dict(macro='{$B:"ctx"}', value="2", description="")])])
    items = table(spark, "host_items", [item(11, 1)])
    trig = table(spark, "triggers", [trigger(100, [11], expression="{1}>{$A} and {2}<{$B} or {$C:\"x\"}",
                                             recovery_expression="{3}>{$D.E}")])
    rows = {(r.triggerid, r.hostid, r.macro)
            for r in audits.undefined_trigger_macros(trig, items, hosts).collect()}
    assert rows == {(100, 1, "{$C}"), (100, 1, "{$D.E}")}


def test_delete_cascade_keeps_triggers_with_surviving_items(spark):
    hosts = _hosts(spark)
    items = table(spark, "host_items", [item(11, 1), item(21, 2)])
    trig = table(spark, "triggers", [trigger(100, [11]), trigger(101, [11, 21]),
                                     trigger(102, [11, 99]), trigger(103, [99])])
    req = table(spark, "search_requests", [
        dict(request_id=1, entity="host", field="hostid", term=" 1 ", mode="exact", combine="or"),
        dict(request_id=1, entity="host", field="hostid", term="abc", mode="exact", combine="or"),
        dict(request_id=2, entity="host", field="hostid", term="77", mode="exact", combine="or")])
    deleted, next_hosts, next_items, next_triggers = audits.host_delete_cascade(req, hosts, items, trig)
    assert {(r.kind, r.id) for r in deleted.collect()} == {
        ("host", 1), ("item", 11), ("trigger", 100), ("trigger", 102)}
    assert next_hosts.count() == 2 and next_items.count() == 1 and next_triggers.count() == 2


def test_macro_substitution_prefers_host_and_exact_context(spark):
    hosts = table(spark, "hosts", [
        host(1, "web1", macros=[dict(macro="{$A}", value="host", description=""),
                                dict(macro='{$D:"x"}', value="dx", description="")],
             parent_templates=[dict(templateid=3, name="T")]),
        host(3, "T", status=3, macros=[dict(macro="{$A}", value="tmpl", description=""),
                                       dict(macro="{$B}", value="7", description=""),
                                       dict(macro="{$D}", value="d", description="")])])
    items = table(spark, "host_items", [item(11, 1)])
    trig = table(spark, "triggers", [trigger(100, [11], expression='{1}>{$A} or {2}>{$B} and {$D:"x"} {$D:"y"} {$E}')])
    row = audits.trigger_macro_expansion(trig, items, hosts).collect()[0]
    assert row.expression == "{1}>host or {2}>7 and dx d {$E}"
