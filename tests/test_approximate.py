"""Approximate jobs stay within their error bounds of the exact answers."""

import datetime as dt
import math
from collections import defaultdict

from opslens.plans import problems, streams
from opslens.sources.tables import Tables


def _rank_ok(values, got, q):
    """``got`` is one of the values and its rank is within 1% of n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_problem_duration_quantiles(spark, sf001):
    exact = defaultdict(list)
    for r in Tables(spark, sf001).problems.filter("r_clock > 0").collect():
        exact[r.severity].append(float(r.r_clock - r.clock))
    rows = problems.problem_duration_quantiles(spark, sf001).collect()
    assert {r.severity for r in rows} == set(exact)
    for r in rows:
        assert r.n == len(exact[r.severity])
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(exact[r.severity], got, q), (r.severity, q, got)


def test_distinct_firing_triggers(spark, sf001):
    t = Tables(spark, sf001)
    from opslens.operators import problems as ops
    from pyspark.sql import functions as F
    from opslens.functions.timefn import utc_date
    pg = ops.problem_groups(t.problems.select("eventid", "objectid", "clock"), t.triggers, t.host_items, t.hosts)
    exact = {(r.groupid, r.day): r.n for r in pg.groupBy("groupid", utc_date("clock").alias("day"))
             .agg(F.countDistinct("objectid").alias("n")).collect()}
    approx = {(r.groupid, r.day): r.triggers for r in problems.distinct_firing_triggers_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n), (k, n, approx[k])


def test_alert_delay_quantiles(spark, sf001):
    from opslens.operators import alerts as al
    env, _ = al.alert_envelopes(Tables(spark, sf001).landed_messages)
    rows = al.alert_events(env).filter("status = 'firing' AND starts_at IS NOT NULL").collect()
    exact = defaultdict(list)
    for r in rows:
        exact[r.route].append((r.received_at - r.starts_at).total_seconds())
    got = streams.alert_delay_quantiles(spark, sf001).collect()
    assert {r.route for r in got} == set(exact)
    for r in got:
        assert r.n == len(exact[r.route])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert any(abs(v - x) < 1e-3 for x in exact[r.route])
            vals = sorted(exact[r.route])
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-3]
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


def test_trap_spread_is_close_to_exact_counts(spark, sf001, tmp_path):
    from opslens.operators import alerts as al
    from opslens.plans import streams
    out = str(tmp_path / "out")
    messages = Tables(spark, sf001).landed_messages
    found = {(r.kind, r.window_start): r.senders for r in streams.trap_spread_windows(spark, sf001, out_dir=out).collect()}
    senders = {}
    for trap in al.trap_events(messages).collect():
        for kind in {v.value for v in trap.varbinds if v.oid.endswith("snmpTrapOID.0")} if trap.source_address else ():
            hour = trap.received_at.replace(minute=0, second=0, microsecond=0)
            for back in range(24):
                senders.setdefault((kind, hour - dt.timedelta(hours=back)), set()).add(trap.source_address)
    assert found.keys() == senders.keys() and len(found) > 100
    assert all(abs(n - len(senders[key])) <= max(1, 0.05 * len(senders[key])) for key, n in found.items())
    many = spark.range(200_000).selectExpr(
        "timestamp'2025-11-01 00:30:00' received_at", "cast(id % 50000 as string) source_address",
        "array(struct('snmpTrapOID.0' oid, 'x' value)) varbinds")
    estimate = al.trap_spread_windows(al.trap_senders(many)).first().senders
    assert abs(estimate - 50_000) < 2_500
