"""Message transforms, and streams that restart from their checkpoint."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from builders import table
from opslens.operators import alerts as al
from opslens.sources import schemas
from opslens.sources.tables import Tables
from opslens.streaming import runner

T0 = dt.datetime(2025, 11, 1, 12, 0, tzinfo=dt.timezone.utc)


def _msg(i, path, body, minutes=0):
    return dict(message_id=i, received_at=T0 + dt.timedelta(minutes=minutes), path=path, body=body)


# Made-up webhook envelope for the test: one firing and one resolved alert.
ENVELOPE = {"receiver": "ops", "status": "firing",
            "alerts": [
                {"status": "resolved", "labels": {"alertname": "Disk", "instance": "h1"},
                 "annotations": {"summary": "s1"}, "startsAt": "2025-11-01T10:00:00Z",
                 "endsAt": "2025-11-01T11:00:00Z"},
                {"status": "firing", "labels": {"alertname": "Disk", "instance": "h2"},
                 "annotations": {"summary": "s2", "description": "d2"},
                 "startsAt": "2025-11-01T11:30:00Z", "endsAt": "0001-01-01T00:00:00Z"}],
            "groupLabels": {"alertname": "Disk"},
            "commonLabels": {"alertname": "Disk", "job": "node", "env": "prod"}}

# Made-up trap texts for the test.
TRAP = "host-a\nUDP: [172.16.10.12]:4000->[10.0.0.8]:162\nSNMPv2-MIB::snmpTrapOID.0 IF-MIB::linkDown\n"
FORWARDED = TRAP + "SNMP-COMMUNITY-MIB::snmpTrapAddress.0 192.0.2.7\nIF-MIB::ifIndex.3\n"


def test_digest_orders_firing_first(spark):
    msgs = table(spark, "landed_messages", [_msg(1, "/api/Ops/v2", json.dumps(ENVELOPE))])
    env, _ = al.alert_envelopes(msgs)
    row = al.alert_digests(env).collect()[0]
    assert (row.icon, row.status_upper, row.route) == ("🔥", "FIRING", "Ops")
    assert [(e.kind, e.instance, e.summary, e.ends_at) for e in row.entries] == [
        ("firing", "h2", "s2", None), ("resolved", "h1", None, "2025-11-01T11:00:00Z")]


def test_alert_events_filter_and_times(spark):
    resolved_env = dict(ENVELOPE, status="resolved")
    other = dict(ENVELOPE, status="weird")
    msgs = table(spark, "landed_messages", [
        _msg(1, "/api/ops", json.dumps(ENVELOPE)), _msg(2, "/api/ops", json.dumps(resolved_env)),
        _msg(3, "/api/ops", json.dumps(other)), _msg(4, "/api/ops", '{"receiver": "x", "alerts": [')])
    env, bad = al.alert_envelopes(msgs)
    rows = {(r.message_id, r.pos, r.status, r.ends_at is None) for r in al.alert_events(env).collect()}
    assert rows == {(1, 0, "resolved", False), (1, 1, "firing", True), (2, 0, "resolved", False)}
    assert [r.message_id for r in bad.collect()] == [4]


def test_group_summary_subject(spark):
    msgs = table(spark, "landed_messages", [_msg(1, "/api/ops", json.dumps(ENVELOPE))])
    env, _ = al.alert_envelopes(msgs)
    row = al.alert_group_summary(env).collect()[0]
    assert (row.total, row.firing, row.resolved) == (2, 1, 1)
    assert [e.key for e in row.extra_labels] == ["env", "job"]
    assert row.subject == "[ 🔥FIRING:1 ] Disk"


def test_trap_source_address_and_override(spark):
    msgs = table(spark, "landed_messages", [_msg(1, "/traps/snmptrapd", TRAP),
                                            _msg(2, "/traps/snmptrapd", FORWARDED)])
    rows = {r.message_id: r for r in al.trap_events(msgs).collect()}
    assert rows[1].source_address == "172.16.10.12"
    assert rows[2].source_address == "192.0.2.7"
    assert rows[2].varbinds[-1].oid == "IF-MIB::ifIndex.3" and rows[2].varbinds[-1].value == ""


def test_receipts(spark):
    # Made-up delivery receipts for the test, one deliberately unparsable.
    msgs = table(spark, "landed_messages", [
        _msg(1, "/receipts/chat", '{"createdAt": "1766558284975", "chatRoomId": "-1001"}'),
        _msg(2, "/receipts/chat", '{"status_code": 403, "message": "Forbidden"}'),
        _msg(3, "/receipts/chat", "oops")])
    log, bad = al.delivery_outcomes(msgs)
    rows = {r.message_id: r for r in log.collect()}
    assert rows[1].outcome == "Send" and rows[1].room == "-1001"
    assert rows[1].at.replace(tzinfo=dt.timezone.utc).timestamp() == 1766558284
    assert rows[2].outcome == "Error" and rows[2].status_code == 403
    assert [r.message_id for r in bad.collect()] == [3]


def _land(spark, folder, rows, name):
    table(spark, "landed_messages", rows).write.parquet(os.path.join(folder, name))


def test_restart_from_checkpoint_adds_no_duplicates(spark):
    root = tempfile.mkdtemp(prefix="opslens-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(spark, landing, [_msg(1, "/traps/snmptrapd", TRAP)], "a")
    out, ckpt = os.path.join(root, "traps"), os.path.join(root, "ckpt")

    def once():
        src = spark.readStream.schema(schemas.LANDED_MESSAGES).option("recursiveFileLookup", "true") \
            .parquet(landing)
        runner.run(runner.append_stream(al.trap_events(src), out, ckpt))

    once()
    once()
    _land(spark, landing, [_msg(2, "/traps/snmptrapd", FORWARDED), _msg(3, "/api/x", "{}")], "b")
    once()
    ids = sorted(r.message_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2]


def test_split_stream_replays_idempotently(spark):
    root = tempfile.mkdtemp(prefix="opslens-split-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(spark, landing, [_msg(1, "/receipts/chat", '{"chatRoomId": "r", "createdAt": "1"}'),
                           _msg(2, "/receipts/chat", "bad")], "a")
    ckpt = os.path.join(root, "ckpt")

    def once():
        src = spark.readStream.schema(schemas.LANDED_MESSAGES).option("recursiveFileLookup", "true") \
            .parquet(landing)
        runner.run(runner.split_stream(src, {"log": lambda b: al.delivery_outcomes(b)[0],
                                             "quarantine": lambda b: al.delivery_outcomes(b)[1]},
                                       root, ckpt))

    once()
    _land(spark, landing, [_msg(3, "/receipts/chat", '{"status_code": 500, "message": "x"}')], "b")
    once()
    assert sorted(r.message_id for r in runner.read_split(spark, root, "log").collect()) == [1, 3]
    assert [r.message_id for r in runner.read_split(spark, root, "quarantine").collect()] == [2]


def test_stream_equals_batch(spark, sf0001):
    from opslens.plans import streams
    streamed = streams.alert_events(spark, sf0001)
    env, _ = al.alert_envelopes(Tables(spark, sf0001).landed_messages)
    batch = al.alert_events(env)
    assert sorted(streamed.select(batch.columns).collect()) == sorted(batch.collect())


def test_problem_stream_equals_board(spark, sf0001):
    from opslens.plans import problems, streams
    assert sorted(streams.current_problem_stream(spark, sf0001).collect()) == \
        sorted(problems.current_problems(spark, sf0001).collect())


def test_event_rate_windows_count_each_event_once(spark, sf0001):
    from opslens.plans import streams
    got = streams.event_rate_windows(spark, sf0001)
    ev = Tables(spark, sf0001).trigger_events.dropDuplicates(["eventid"])
    want = al.event_rate_windows(ev)
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
    assert got.agg(F.sum("problems")).first()[0] == ev.filter("value = 1 AND source = 0 AND object = 0").count()


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path, sf0001):
    from opslens.plans import streams
    base = tmp_path / "snap"
    Tables(spark, sf0001).landed_messages.repartition(3).write.parquet(str(base / "landed_messages.parquet"))
    streamed = streams.trap_events(spark, str(base), out_dir=str(tmp_path / "out"))
    batch = al.trap_events(Tables(spark, sf0001).landed_messages)
    assert sorted(streamed.select(batch.columns).collect()) == sorted(batch.collect())


def _split_events(spark, sf0001, folder):
    """The event log as three files: newest third first, copies repeated across files."""
    ev = Tables(spark, sf0001).trigger_events
    cut = ev.approxQuantile("clock", [0.33, 0.66], 0.0)
    newest = ev.filter(F.col("clock") >= cut[1])
    middle = ev.filter((F.col("clock") >= cut[0]) & (F.col("clock") < cut[1]))
    oldest = ev.filter(F.col("clock") < cut[0])
    for i, part in enumerate([newest, middle.unionByName(newest.limit(50)), oldest.unionByName(middle.limit(50))]):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return ev


def test_streams_over_many_batches_equal_batch_results(spark, sf0001, tmp_path):
    from opslens.operators import problems as pops
    landing = str(tmp_path / "landing")
    ev = _split_events(spark, sf0001, landing)

    def events():
        return spark.readStream.schema(schemas.TRIGGER_EVENTS).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)

    rates = str(tmp_path / "rates")
    runner.run(runner.refresh_stream(al.event_rate_counts(events().dropDuplicates(["eventid"])), rates,
                                     str(tmp_path / "c1"), finish=al.event_rate_rollup))
    want = al.event_rate_windows(ev.dropDuplicates(["eventid"]))
    assert sorted(spark.read.parquet(rates).select(want.columns).collect()) == sorted(want.collect())

    state = str(tmp_path / "state")
    latest = pops.latest_event_per_trigger(events().filter("source = 0 AND object = 0"))
    runner.run(runner.upsert_stream(latest, state, str(tmp_path / "c2"), ["objectid"]))
    got = spark.read.parquet(runner.latest_version(spark, state))
    want = pops.latest_event_per_trigger(ev.filter("source = 0 AND object = 0"))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
