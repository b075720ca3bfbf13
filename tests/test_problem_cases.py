"""Hand-computed cases and invariants of the problem-board jobs."""

from pyspark.sql import functions as F

from builders import event, host, item, problem, table, trigger
from opslens.operators import availability, graph
from opslens.operators import problems as ops
from opslens.plans import problems as jobs
from opslens.sources.tables import Tables

AS_OF = 1_000_000
TZ = "Europe/Moscow"


def _topology(spark, triggers):
    items = table(spark, "host_items", [item(1, 10), item(2, 20), item(3, 30)])
    hosts = table(spark, "hosts", [
        host(10, "web1", groups=[(1, "MSK/Prod")]),
        host(20, "web2", groups=[(1, "MSK/Prod")]),
        host(30, "web3", groups=[(2, "SPB/Prod")])])
    return table(spark, "triggers", triggers), items, hosts


def test_newer_recovery_hides_older_problem(spark):
    trig, items, hosts = _topology(spark, [trigger(100, [1])])
    events = table(spark, "trigger_events", [event(1, 100, 10, 1), event(2, 100, 20, 0)])
    assert ops.current_problems(events, trig, items, hosts, AS_OF, TZ).count() == 0


def test_equal_clock_is_ordered_by_ns(spark):
    trig, items, hosts = _topology(spark, [trigger(100, [1])])
    events = table(spark, "trigger_events", [event(1, 100, 10, 0, ns=1), event(2, 100, 10, 1, ns=2)])
    rows = ops.current_problems(events, trig, items, hosts, AS_OF, TZ).collect()
    assert [(r.host, r.eventid) for r in rows] == [("web1", 2)]
    assert rows[0].age_seconds == (AS_OF - 10) // 60 * 60


def test_copies_and_host_name_scope(spark):
    # The item sits on an unmonitored host whose name is also used by a monitored host.
    items = table(spark, "host_items", [item(1, 11)])
    hosts = table(spark, "hosts", [host(10, "web1", status=0), host(11, "web1", status=1)])
    trig = table(spark, "triggers", [trigger(100, [1])])
    events = table(spark, "trigger_events", [event(5, 100, 10, 1), event(5, 100, 10, 1)])
    rows = ops.current_problems(events, trig, items, hosts, AS_OF, TZ).collect()
    assert [(r.host, r.eventid) for r in rows] == [("web1", 5)]


def test_dependency_suppression_is_one_hop(spark):
    # C depends on B, B on A; A and C are open: both stay.
    trig = table(spark, "triggers", [trigger(1, [1]), trigger(2, [2], dependencies=[1]),
                                     trigger(3, [3], dependencies=[2])])
    probs = table(spark, "problems", [problem(10, 1, 5), problem(30, 3, 5)])
    kept = ops.dependency_suppression(probs, probs, trig).select("objectid").collect()
    assert sorted(r.objectid for r in kept) == [1, 3]


def test_acknowledged_upstream_still_suppresses(spark):
    # B depends on A; both open and A acknowledged: no row at all.
    trig, items, hosts = _topology(spark, [trigger(1, [1]), trigger(2, [2], dependencies=[1])])
    probs = table(spark, "problems", [problem(10, 1, 5, acknowledged=1), problem(20, 2, 5)])
    assert ops.open_problems(probs, trig, items, hosts, ["MSK/"], AS_OF).count() == 0


def test_open_problem_scope_and_maintenance_flag(spark):
    trig, items, hosts = _topology(spark, [trigger(1, [1]), trigger(3, [3])])
    hosts = hosts.withColumn("maintenance_status", F.when(F.col("hostid") == 10, 1).otherwise(0))
    probs = table(spark, "problems", [problem(10, 1, 5), problem(30, 3, 5)])
    rows = ops.open_problems(probs, trig, items, hosts, ["MSK/"], AS_OF).collect()
    assert [(r.host, r.eventid, r.in_maintenance) for r in rows] == [("web1", 10, True)]


def test_chunking_does_not_change_recovery_matching(spark, sf0001):
    events = Tables(spark, sf0001).trigger_events
    fine = ops.problems_from_events(events, chunk_seconds=60).collect()
    coarse = ops.problems_from_events(events, chunk_seconds=86400 * 7).collect()
    assert sorted(fine) == sorted(coarse)


def test_chunking_does_not_change_flapping(spark, sf0001):
    events = Tables(spark, sf0001).trigger_events
    fine = ops.flapping_triggers(events, min_changes=1, chunk_seconds=60).collect()
    coarse = ops.flapping_triggers(events, min_changes=1, chunk_seconds=86400).collect()
    assert sorted(fine) == sorted(coarse)


def test_flapping_counts_first_event_and_cross_day_changes(spark):
    day = 86400
    events = table(spark, "trigger_events", [
        event(1, 7, 100, 1), event(2, 7, 200, 0), event(3, 7, 300, 0),
        event(4, 7, day + 10, 1)])
    rows = {(r.day.isoformat(), r.changes, r.events, r.problems)
            for r in ops.flapping_triggers(events, min_changes=1).collect()}
    assert rows == {("1970-01-01", 2, 3, 1), ("1970-01-02", 1, 1, 1)}


def test_state_merge_is_idempotent(spark, sf0001):
    t = Tables(spark, sf0001)
    once = ops.trigger_state_merge(t.triggers, t.trigger_events)
    twice = ops.trigger_state_merge(once.drop("changed"), t.trigger_events)
    assert twice.filter("changed").count() == 0


def test_closure_terminates_on_cycles(spark):
    trig = table(spark, "triggers", [trigger(1, [1], dependencies=[2]),
                                     trigger(2, [1], dependencies=[3]),
                                     trigger(3, [1], dependencies=[1, 1, 9])])
    rows = {(r.triggerid, r.upstream_id, r.hops) for r in graph.dependency_closure(trig).collect()}
    assert rows == {(1, 2, 1), (1, 3, 2), (1, 9, 3), (2, 3, 1), (2, 1, 2), (2, 9, 2),
                    (3, 1, 1), (3, 9, 1), (3, 2, 2)}


def test_root_cause_counts_transitive_open_upstreams(spark):
    trig = table(spark, "triggers", [trigger(1, [1]), trigger(2, [1], dependencies=[1]),
                                     trigger(3, [1], dependencies=[2])])
    probs = table(spark, "problems", [problem(10, 1, 5), problem(30, 3, 5), problem(31, 3, 6, r_clock=9)])
    rows = {(r.eventid, r.upstream_open, r.is_root)
            for r in graph.root_cause_problems(probs, trig).collect()}
    assert rows == {(10, 0, True), (30, 1, False)}


def test_state_at_uses_latest_earlier_event(spark):
    trig = table(spark, "triggers", [trigger(1, [1])])
    day0 = 1759363200  # 2025-10-02 00:00 UTC
    events = table(spark, "trigger_events", [
        event(1, 1, day0 - 50, 1), event(2, 1, day0 + 10, 0), event(3, 1, day0 + 86400, 1)])
    rows = ops.trigger_state_at(events, trig, "2025-10-02", "2025-10-04").orderBy("at").collect()
    assert [(r.value, r.eventid) for r in rows] == [(1, 1), (0, 2), (1, 3)]


def test_firing_trigger_hosts_use_monitored_host_names(spark):
    items = table(spark, "host_items", [item(1, 10), item(2, 11)])
    hosts = table(spark, "hosts", [host(10, "web1"), host(11, "web2", status=1)])
    trig = table(spark, "triggers", [trigger(100, [1, 2]), trigger(101, [1], value=0)])
    rows = {(r.host, r.triggerid) for r in ops.firing_trigger_hosts(trig, items, hosts).collect()}
    assert rows == {("web1", 100)}


def test_event_load_quarantines_invalid_codes(spark):
    bad_value = dict(event(2, 7, 10, 2))
    bad_ack = dict(event(3, 7, 11, 1), acknowledged=5)
    bad_sev = dict(event(4, 7, 12, 1), severity=9)
    bad_source = dict(event(5, 7, 13, 1), source=7)
    events = table(spark, "trigger_events", [event(1, 7, 86400 + 5, 1), event(1, 7, 86400 + 5, 1),
                                             bad_value, bad_ack, bad_sev, bad_source])
    clean, quarantine = ops.event_load_split(events)
    assert [(r.eventid, r.event_date.isoformat()) for r in clean.collect()] == [(1, "1970-01-02")]
    assert {r.eventid: r.reason for r in quarantine.collect()} == {
        2: "value not 0 or 1", 3: "acknowledged not 0 or 1", 4: "severity outside 0..5", 5: "unknown source"}


def test_event_load_job_with_only_invalid_rows(spark, tmp_path):
    from opslens.plans.problems import trigger_event_load
    folder = tmp_path / "snap"
    table(spark, "trigger_events", [dict(event(1, 7, 10, 1), severity=9)]).write.parquet(
        str(folder / "trigger_events.parquet"))
    assert trigger_event_load(spark, str(folder), out_path=str(tmp_path / "out")).count() == 0


def test_a_later_load_replaces_only_its_dates(spark, tmp_path):
    out = str(tmp_path / "events")
    day = 86400

    def load(name, rows):
        folder = str(tmp_path / name)
        table(spark, "trigger_events", rows).write.parquet(f"{folder}/trigger_events.parquet")
        return {r.eventid for r in jobs.trigger_event_load(spark, folder, out_path=out).collect()}

    assert load("a", [event(1, 1, 10, 1), event(2, 1, day, 1), event(3, 1, day, 7)]) == {1, 2}
    assert load("b", [event(4, 1, day + 5, 1)]) == {1, 4}
    assert jobs.loaded_events(spark, out, "quarantine").count() == 0
    assert load("c", [event(4, 1, day + 5, 1)]) == {1, 4}


def test_maintenance_is_listed_once_for_shared_groups_hosts_and_periods(spark):
    trig = table(spark, "triggers", [trigger(100, [1]), trigger(200, [2])])
    items = table(spark, "host_items", [item(1, 10), item(2, 20)])
    hosts = table(spark, "hosts", [host(10, "a", groups=[(1, "x"), (2, "y")]), host(20, "b")])
    periods = [dict(timeperiodid=i, timeperiod_type=0, start_date=start, period=length)
               for i, (start, length) in enumerate([(100, 50), (120, 200_000), (130, 10), (110, 15)])]
    maintenances = table(spark, "maintenances", [dict(
        maintenanceid=7, name="m", maintenance_type=1, hostids=[10, 20, 20], groupids=[2, 1, 3], timeperiods=periods)])
    problems = table(spark, "problems", [
        problem(eventid, objectid, clock) for eventid, objectid, clock in
        [(1, 100, 99), (2, 100, 100), (3, 100, 149), (4, 200, 150), (5, 100, 200_119), (6, 100, 200_120)]])
    rows = ops.problems_during_maintenance(problems, trig, items, hosts, maintenances).collect()
    assert sorted(map(tuple, rows)) == [
        (2, 10, 7, 100, 1), (3, 10, 7, 100, 1), (4, 20, 7, 120, 1), (5, 10, 7, 120, 1)]


def test_overlapping_times_of_a_group_become_one_a_day(spark):
    day = 86400
    rows = spark.createDataFrame([(1, 10, 50), (1, 20, 30), (1, 50, 60), (1, 70, 80), (1, day - 5, day + 5), (2, 15, 25)],
                                 "groupid int, since long, until long")
    united = availability.united_by_day(rows, "groupid").select("groupid", "day", "since", "until")
    assert sorted(map(tuple, united.collect())) == [
        (1, 0, 10, 60), (1, 0, 70, 80), (1, 0, day - 5, day), (1, 1, day, day + 5), (2, 0, 15, 25)]
