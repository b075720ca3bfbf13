"""Physical plans: built-in expressions only, no Cartesian products, pushed-down filters."""

import re

import pytest

from opslens.jobs import catalogue
from opslens.operators import problems as ops
from opslens.plans import problems
from opslens.sources.tables import Tables

JOBS = catalogue()
# Jobs whose pattern joins may fall back to a nested loop for terms with no 3-character literal.
PATTERN_JOBS = {"entity_search", "item_search", "trigger_search", "maintenance_search",
                "maintenance_match", "host_monitoring_status", "planned_work_targets",
                "planned_work_change_plan", "maintenance_apply", "planned_work_uncovered", "action_references"}
STREAM_OR_WRITE = {"alert_events", "alert_digests", "trap_events", "delivery_outcomes",
                   "event_log_sink", "message_redelivery_dedup", "alert_storm_sessions",
                   "trap_rate_windows", "event_rate_windows", "alert_delay_quantiles",
                   "current_problem_stream", "maintenance_board_refresh"}
PATH_JOBS = {"host_onboarding", "membership_apply", "entity_upsert", "grants_replace"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAM_OR_WRITE - PATH_JOBS))
def test_no_python_udfs_or_cartesian_products(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct"]:
        assert node not in plan, node
    if name not in PATTERN_JOBS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_flagship_pushes_filters_and_prunes_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    board = ops.current_problems(t.trigger_events, t.triggers, t.host_items, t.hosts,
                                 problems.DEFAULT_AS_OF, problems.DEFAULT_TZ)
    plan = _plan(board)
    assert "PushedFilters: [IsNotNull(source), IsNotNull(object), EqualTo(source,0), EqualTo(object,0)" in plan
    assert "ReadSchema: struct<itemid:bigint,hostid:bigint>" in plan
    assert "ReadSchema: struct<hostid:bigint,host:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["problems_during_maintenance", "item_search", "trigger_search"])
def test_matches_are_not_shuffled_again(spark, sf0001, name):
    """Matches can far outnumber the rows of the tables, so each must leave its join as a row of the result."""
    after_last_join = _plan(JOBS[name](spark, sf0001)).split("Join")[0]
    assert "Exchange" not in after_last_join and "Aggregate" not in after_last_join


@pytest.mark.parametrize("name", ["item_search", "trigger_search"])
def test_rows_are_not_gathered_by_host_group(spark, sf0001, name):
    """There may be few groups, so a task that holds all rows of one would grow with the table."""
    assert not re.search(r"SortMergeJoin \[groupid#\w+\], \[groupid#\w+\], Inner, \(", _plan(JOBS[name](spark, sf0001)))


def test_found_entities_are_not_shuffled(spark, sf0001):
    """Requests multiply what they find, so no shuffle or aggregate may follow where entities meet them."""
    plan = _plan(JOBS["entity_search"](spark, sf0001))
    assert not re.search(r"(Exchange|keys=).*request_id.*entity_id", plan)


def test_no_trigger_carries_a_list_of_its_actions(spark, sf0001):
    assert "collect_set(actionid" not in _plan(JOBS["alert_coverage"](spark, sf0001))


def test_flapping_triggers_hold_no_table_of_event_ids(spark, sf0001):
    assert not re.search(r"keys=\[[^]]*eventid", _plan(JOBS["flapping_triggers"](spark, sf0001)))


@pytest.mark.parametrize("name", ["item_search", "trigger_search"])
def test_requests_get_no_list_of_their_hosts_or_triggers(spark, sf0001, name):
    assert not re.search(r"keys=\[request_id#\w+, (hostid|triggerid)#", _plan(JOBS[name](spark, sf0001)))
