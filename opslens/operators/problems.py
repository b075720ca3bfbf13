"""Problem analytics over the trigger event log and the problem table.

Skew note: one flapping trigger may hold a large share of all events.  Jobs
that need "the newest event per trigger" use a grouped ``max(struct(...))``,
which Spark combines map-side before the shuffle, so the hot trigger costs
one row per input partition.  Jobs that need the *ordered* sequence of a
trigger's events (next recovery, previous state) cut each trigger's log into
time chunks, scan each chunk with a window, and stitch chunk boundaries
through a small per-chunk summary; no task ever holds a whole trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.codes import SEVERITY_LABELS, decode
from opslens.functions.timefn import SECONDS_PER_DAY, floor_minute, local_wall, utc_date
from opslens.operators.topology import (dependency_edges, first_shared, host_group_sets, host_groups, trigger_hosts,
                                       trigger_items)

EVENT_ORDER = ["clock", "ns", "eventid"]

# Chunk length for ordered per-trigger scans; divides a day so chunks nest in UTC days.
# One minute: even a trigger holding a third of a 100 TB log over three months puts
# only ~250 MB in one chunk, while the per-chunk summary stays one row per active minute.
DEFAULT_CHUNK_SECONDS = 60


def latest_event_per_trigger(events: DataFrame) -> DataFrame:
    """Newest event per ``objectid`` by ``(clock, ns, eventid)``.

    A grouped max over a struct whose leading fields are the ordering keys;
    repeated copies of an event cannot change the result, so no dedup pass
    is needed.
    """
    newest = F.max(F.struct(*EVENT_ORDER, "value", "acknowledged", "severity", "name"))
    return events.groupBy("objectid").agg(newest.alias("e")).select("objectid", "e.*")


def latest_unacked_events(events: DataFrame) -> DataFrame:
    """Newest event per trigger, kept only when it is an unacknowledged problem.

    The state filter runs after the ranking: a newer recovery hides an
    older problem.
    """
    return latest_event_per_trigger(events).filter(
        (F.col("value") == 1) & (F.col("acknowledged") == 0))


def firing_trigger_hosts(triggers: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct ``(host, triggerid)`` of firing triggers (value 1) on monitored host names.

    A host is kept when its technical name equals that of some host with
    status 0; item and trigger status are not consulted.
    """
    monitored_names = hosts.filter(F.col("status") == 0).select("host")
    return (trigger_items(triggers.filter(F.col("value") == 1))
            .join(items.select("itemid", "hostid"), "itemid")
            .join(hosts.select("hostid", "host"), "hostid")
            .join(monitored_names, "host", "left_semi")
            .select("host", "triggerid").distinct())


def events_on_hosts(latest: DataFrame, triggers: DataFrame, items: DataFrame,
                    hosts: DataFrame) -> DataFrame:
    """Trigger events of firing triggers, once per item on a monitored host, with ``host``."""
    # The per-trigger events are used once: they meet the firing triggers
    # first, so only their function items are unnested and joined on.
    firing = triggers.filter(F.col("value") == 1).select(
        F.col("triggerid").alias("objectid"), F.col("functions.itemid").alias("itemids"))
    monitored_names = hosts.filter(F.col("status") == 0).select("host")
    return (latest.join(firing, "objectid")
            .select("*", F.explode(F.array_distinct("itemids")).alias("itemid"))
            .join(items.select("itemid", "hostid"), "itemid")
            .join(hosts.select("hostid", "host"), "hostid")
            .join(monitored_names, "host", "left_semi"))


def problem_board(on_hosts: DataFrame, as_of: int, tz: str) -> DataFrame:
    """Board rows of problem events on hosts, with age at ``as_of`` and start as wall time in ``tz``."""
    age = F.lit(as_of).cast("bigint") - F.col("clock")
    return (on_hosts.withColumn("triggerid", F.col("objectid"))
            .select(
                "host", "eventid", "triggerid",
                decode("severity", SEVERITY_LABELS).alias("severity_label"),
                F.col("name").alias("problem"),
                local_wall("clock", tz).alias("started"),
                floor_minute(age).alias("age_seconds"))
            .distinct())


def current_problems(events: DataFrame, triggers: DataFrame, items: DataFrame,
                     hosts: DataFrame, as_of: int, tz: str) -> DataFrame:
    """Hosts whose trigger's newest event is an unacknowledged problem.

    One row per ``(host, eventid)`` with severity label, problem text, the
    start as wall time in ``tz`` and the age in whole minutes.
    """
    latest = latest_unacked_events(
        events.filter((F.col("source") == 0) & (F.col("object") == 0)))
    return problem_board(events_on_hosts(latest, triggers, items, hosts), as_of, tz)


def board_changes(changed: DataFrame, triggers: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """What changed triggers show on the board: ``objectid`` and ``newest``, its event with all its hosts.

    A trigger whose newest event is no unacknowledged problem has no hosts there.
    """
    shown = changed.filter((F.col("value") == 1) & (F.col("acknowledged") == 0))
    per_trigger = (events_on_hosts(shown.select("objectid"), triggers, items, hosts)
                   .groupBy("objectid").agg(F.array_sort(F.collect_set("host")).alias("hosts")))
    return changed.join(per_trigger, "objectid", "left").select("objectid", F.struct(
        *EVENT_ORDER, "severity", "name", F.coalesce("hosts", F.array().cast("array<string>")).alias("hosts"))
        .alias("newest"))


def hosts_in_group_pattern(hosts: DataFrame, prefixes: list[str]) -> DataFrame:
    """Monitored hosts with a group whose name starts with a prefix, case-sensitively."""
    def in_scope(g):
        cond = None
        for p in prefixes:
            c = g["name"].startswith(p)
            cond = c if cond is None else (cond | c)
        return cond
    return hosts.filter((F.col("status") == 0) & F.exists("groups", in_scope))


def suppressed_by_dependency(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Trigger ids with a direct upstream trigger that has an unresolved problem.

    Any unresolved problem counts, acknowledged or out of scope; one hop only.
    """
    open_triggers = problems.filter(F.col("r_clock") == 0).select(
        F.col("objectid").alias("upstream_id"))
    return (dependency_edges(triggers).join(open_triggers, "upstream_id", "left_semi")
            .select("triggerid").distinct())


def dependency_suppression(candidates: DataFrame, problems: DataFrame,
                           triggers: DataFrame) -> DataFrame:
    """Drop candidate problems whose trigger is suppressed by an open upstream problem."""
    suppressed = suppressed_by_dependency(problems, triggers)
    return candidates.join(suppressed.withColumnRenamed("triggerid", "objectid"),
                           "objectid", "left_anti")


def open_problems(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                  hosts: DataFrame, prefixes: list[str], as_of: int) -> DataFrame:
    """Unresolved, unacknowledged problems of enabled triggers on in-scope monitored hosts.

    Maintenance marks a row (``in_maintenance``) and never hides it.
    """
    candidates = problems.filter((F.col("r_clock") == 0) & (F.col("acknowledged") == 0))
    candidates = dependency_suppression(candidates, problems, triggers)
    enabled = triggers.filter((F.col("value") == 1) & (F.col("status") == 0)).select(
        F.col("triggerid").alias("objectid"), F.col("functions.itemid").alias("itemids"))
    scoped_hosts = hosts_in_group_pattern(hosts, prefixes).select(
        "hostid", "host", "maintenance_status")
    on_hosts = (candidates.join(enabled, "objectid")
                .select("*", F.explode(F.array_distinct("itemids")).alias("itemid"))
                .join(items.filter(F.col("status") == 0).select("itemid", "hostid"), "itemid")
                .join(scoped_hosts, "hostid"))
    age = F.lit(as_of).cast("bigint") - F.col("clock")
    return (on_hosts
            .select(
                "host", "eventid",
                (F.col("maintenance_status") == 1).alias("in_maintenance"),
                "severity",
                F.col("name").alias("problem"),
                F.timestamp_seconds("clock").alias("started"),
                floor_minute(age).alias("age_seconds"))
            .dropDuplicates(["host", "eventid"]))


# ---------------------------------------------------------------------------
# Ordered scans of each trigger's events, chunked by time.
# ---------------------------------------------------------------------------

def _trigger_chunks(events: DataFrame, chunk_seconds: int) -> DataFrame:
    """Trigger events, copies included, hash-partitioned by (objectid, chunk)."""
    return (events.filter((F.col("source") == 0) & (F.col("object") == 0))
            .withColumn("chunk", F.floor(F.col("clock") / chunk_seconds)).repartition("objectid", "chunk"))


def _chunked_trigger_events(events: DataFrame, chunk_seconds: int) -> DataFrame:
    """Trigger events, one row per eventid, hash-partitioned by (objectid, chunk).

    Copies of an event are identical, so they share the chunk and are removed
    inside the partition without another shuffle.
    """
    return _trigger_chunks(events, chunk_seconds).dropDuplicates(["objectid", "chunk", "eventid"])


def problems_from_events(events: DataFrame,
                         chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Rebuild problems: each problem event with the first later recovery of its trigger.

    Inside a chunk a window finds the earliest recovery after each event;
    problems with none there take the earliest recovery of the following
    chunks, found with a window over the per-chunk summary.
    """
    ev = _chunked_trigger_events(events, chunk_seconds)
    rec = F.when(F.col("value") == 0, F.struct(*EVENT_ORDER))
    # "Earliest recovery among the following rows" as a running min in reverse
    # order: a frame growing from the partition start is evaluated incrementally,
    # while a frame running to the partition end would be re-aggregated per row.
    newest_first = [F.col(c).desc() for c in EVENT_ORDER]
    following = (Window.partitionBy("objectid", "chunk").orderBy(*newest_first)
                 .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("next_rec", F.min(rec).over(following))

    chunk_first = ev.groupBy("objectid", "chunk").agg(F.min(rec).alias("first_rec"))
    later = Window.partitionBy("objectid").orderBy(F.col("chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_after = chunk_first.select(
        "objectid", "chunk", F.min("first_rec").over(later).alias("after_rec"))

    probs = ev.filter(F.col("value") == 1)
    resolved_here = probs.filter(F.col("next_rec").isNotNull())
    resolved_later = (probs.filter(F.col("next_rec").isNull())
                      .join(chunk_after, ["objectid", "chunk"], "left")
                      .withColumn("next_rec", F.col("after_rec")).drop("after_rec"))
    out = resolved_here.unionByName(resolved_later)
    return out.select(
        "eventid", "objectid", "clock", "ns",
        F.col("next_rec.eventid").alias("r_eventid"),
        F.coalesce(F.col("next_rec.clock"), F.lit(0).cast("bigint")).alias("r_clock"),
        F.coalesce(F.col("next_rec.ns"), F.lit(0)).alias("r_ns"),
        "severity", "acknowledged", "name")


def flapping_triggers(events: DataFrame, min_changes: int = 10,
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trigger-days with at least ``min_changes`` state changes.

    A change is an event whose value differs from the previous event of the
    same trigger, wherever that falls; a trigger's first event is a change.
    Chunks summarise their first and last value and their inner changes;
    a window over chunks supplies each chunk's predecessor value.
    """
    if 86400 % chunk_seconds:
        raise ValueError("chunk_seconds must divide a day")
    ev = _trigger_chunks(events, chunk_seconds)
    w = Window.partitionBy("objectid", "chunk").orderBy(*EVENT_ORDER)
    prev = F.lag("value").over(w)
    # Copies of an event follow each other in this order, so no table of seen ids is held in memory.
    ev = ev.withColumns({
        "inner_change": F.when(prev.isNotNull() & (prev != F.col("value")), 1).otherwise(0),
        "copy": F.coalesce(F.lag("eventid").over(w) == F.col("eventid"), F.lit(False))}).where("NOT copy")
    chunks = ev.groupBy("objectid", "chunk").agg(
        F.min(F.struct(*EVENT_ORDER, "value")).alias("first"),
        F.max(F.struct(*EVENT_ORDER, "value")).alias("last"),
        F.sum("inner_change").alias("inner"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("value") == 1, 1).otherwise(0)).alias("problems"))
    by_chunk = Window.partitionBy("objectid").orderBy("chunk")
    prev_last = F.lag(F.col("last.value")).over(by_chunk)
    boundary = F.when(prev_last.isNull() | (prev_last != F.col("first.value")), 1).otherwise(0)
    chunks = chunks.withColumn("changes", F.col("inner") + boundary)
    day = F.date_from_unix_date(F.floor(F.col("chunk") * chunk_seconds / 86400).cast("int"))
    return (chunks.groupBy("objectid", day.alias("day"))
            .agg(F.sum("changes").cast("bigint").alias("changes"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.sum("problems").cast("bigint").alias("problems"))
            .filter(F.col("changes") >= min_changes))


def trigger_state_at(events: DataFrame, triggers: DataFrame, first_day: str,
                     last_day: str) -> DataFrame:
    """As-of join of triggers with daily UTC-midnight checkpoints.

    For each checkpoint ``t`` in ``[first_day, last_day]`` the state is the
    latest event with ``clock < t``.  The newest event of each (trigger, UTC
    day) is found with a combinable aggregate; it then holds from the next
    midnight up to and including the midnight of the trigger's next active
    day, so the output is produced by exploding those short date ranges.
    """
    ev = events.filter((F.col("source") == 0) & (F.col("object") == 0)).join(
        triggers.select(F.col("triggerid").alias("objectid")), "objectid", "left_semi")
    daily = ev.groupBy("objectid", utc_date("clock").alias("day")).agg(
        F.max(F.struct(*EVENT_ORDER, "value")).alias("e"))
    nxt = F.lead("day").over(Window.partitionBy("objectid").orderBy("day"))
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    spans = daily.select(
        "objectid", "e",
        F.greatest(F.date_add("day", 1), lo).alias("from_day"),
        F.least(F.coalesce(nxt, hi), hi).alias("to_day"))
    spans = spans.filter(F.col("from_day") <= F.col("to_day"))
    at_day = F.explode(F.sequence("from_day", "to_day"))
    return spans.select(
        F.col("objectid").alias("triggerid"), at_day.alias("at_day"), "e"
    ).select(
        "triggerid",
        F.timestamp_seconds(F.unix_date("at_day").cast("bigint") * 86400).alias("at"),
        F.col("e.value").alias("value"),
        F.col("e.eventid").alias("eventid"),
        F.col("e.clock").alias("since"))


def trigger_state_merge(triggers: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each trigger's newest event into ``value`` and ``lastchange``.

    Returns the full next snapshot of ``triggers`` with a ``changed`` flag.
    Applying it again to its own output changes nothing, because a change
    moves ``lastchange`` to the event's clock.
    """
    newest = latest_event_per_trigger(
        events.filter((F.col("source") == 0) & (F.col("object") == 0))
    ).select(F.col("objectid").alias("triggerid"),
             F.col("clock").alias("e_clock"), F.col("value").alias("e_value"))
    joined = triggers.join(newest, "triggerid", "left")
    changed = F.coalesce(F.col("e_clock") > F.col("lastchange"), F.lit(False))
    cols = []
    for c in triggers.columns:
        if c == "value":
            cols.append(F.when(changed, F.col("e_value")).otherwise(F.col("value")).alias("value"))
        elif c == "lastchange":
            cols.append(F.when(changed, F.col("e_clock")).otherwise(F.col("lastchange"))
                        .alias("lastchange"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, changed.alias("changed"))


def problem_hosts(problems: DataFrame, triggers: DataFrame, items: DataFrame) -> DataFrame:
    """Problems with each distinct host of their trigger's function items."""
    th = trigger_hosts(triggers, items).withColumnRenamed("triggerid", "objectid")
    return problems.join(th, "objectid")


def trigger_groups(triggers: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct ``(objectid, groupid)``: the groups of the hosts of each trigger's items."""
    hg = host_groups(hosts).select("hostid", "groupid")
    return (trigger_hosts(triggers, items).join(hg, "hostid")
            .select(F.col("triggerid").alias("objectid"), "groupid").distinct())


def problem_groups(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                   hosts: DataFrame) -> DataFrame:
    """Problems with each distinct group of their hosts; a problem counts once per group.

    The trigger-to-group pairs are made distinct at dimension size first, so
    the problem table is joined once and needs no dedup shuffle.
    """
    return problems.join(trigger_groups(triggers, items, hosts), "objectid")


def problem_duration_by_group(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                              hosts: DataFrame) -> DataFrame:
    """Per (group, severity): open and resolved counts, mean and longest resolution time."""
    pg = problem_groups(problems.select("eventid", "objectid", "clock", "r_clock", "severity"),
                        triggers, items, hosts)
    resolved = F.col("r_clock") > 0
    dur = F.when(resolved, F.col("r_clock") - F.col("clock"))
    return pg.groupBy("groupid", "severity").agg(
        F.count(F.when(F.col("r_clock") == 0, 1)).alias("open"),
        F.count(F.when(resolved, 1)).alias("resolved"),
        F.avg(dur).cast("double").alias("mean_seconds"),
        F.max(dur).cast("bigint").alias("max_seconds"))


def problem_duration_quantiles(problems: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of resolution time per severity (rank error <= n/accuracy)."""
    dur = (F.col("r_clock") - F.col("clock")).cast("double")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    return (problems.filter(F.col("r_clock") > 0)
            .groupBy("severity").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("severity", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_firing_triggers_approx(problems: DataFrame, triggers: DataFrame,
                                    items: DataFrame, hosts: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct problem triggers per (group, UTC day)."""
    pg = problem_groups(problems.select("eventid", "objectid", "clock"), triggers, items, hosts)
    return pg.groupBy("groupid", utc_date("clock").alias("day")).agg(
        F.approx_count_distinct("objectid", rsd).cast("bigint").alias("triggers"))


def problem_counts_cube(problems: DataFrame) -> DataFrame:
    """Problem counts over the cube of (UTC day, severity), grand total included."""
    return (problems.withColumn("day", utc_date("clock"))
            .cube("day", "severity").agg(
                F.count(F.lit(1)).alias("problems"),
                F.count(F.when(F.col("acknowledged") == 1, 1)).alias("acknowledged"),
                F.count(F.when(F.col("r_clock") == 0, 1)).alias("open")))


def top_noisy_hosts(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                    hosts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most problems and each one's most frequent trigger.

    Ties rank by hostid; the top trigger breaks ties by the smallest id.
    (trigger, host) pairs are distinct, so each (problem, host) row is unique
    without a dedup pass.  The global top-k is a partial top-k per partition
    plus a merge.
    """
    ph = problem_hosts(problems.select("eventid", "objectid"), triggers, items).select(
        "hostid", "objectid", "eventid")
    per_trigger = ph.groupBy("hostid", "objectid").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_trigger.groupBy("hostid").agg(
        F.sum("n").cast("bigint").alias("problems"),
        F.max(F.struct("n", (-F.col("objectid")).alias("neg_id"))).alias("top"))
    top = per_host.orderBy(F.desc("problems"), F.asc("hostid")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("problems"), F.asc("hostid"))))
    return ranked.join(hosts.select("hostid", "host"), "hostid", "left").select(
        F.col("rank").cast("int").alias("rank"), "hostid", "host", "problems",
        (-F.col("top.neg_id")).alias("top_trigger"),
        F.col("top.n").cast("bigint").alias("top_count"))


def problems_during_maintenance(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                                hosts: DataFrame, maintenances: DataFrame) -> DataFrame:
    """Problems that started inside a one-time period of a maintenance covering their host.

    A problem meets the periods that its host or one of the host's groups has on
    the problem's UTC day.  Groups are never spelled out to their hosts, and every
    meeting that passes the tests is a row of the result, so what is shuffled
    grows with the tables and not with hosts times maintenances.
    """
    day = lambda second: F.floor(second / SECONDS_PER_DAY)
    periods = maintenances.select("maintenanceid", "maintenance_type", F.explode("timeperiods").alias("tp")).where(
        "tp.timeperiod_type = 0").select(
        "maintenanceid", "maintenance_type", F.col("tp.start_date").alias("first_start"),
        (F.col("tp.start_date") + F.col("tp.period")).alias("until"))
    # Of overlapping periods, the one that starts first keeps the time that they share.
    earlier = Window.partitionBy("maintenanceid").orderBy("first_start", "until").rowsBetween(
        Window.unboundedPreceding, -1)
    periods = periods.withColumn("since", F.greatest("first_start", F.max("until").over(earlier))).where(
        "since < until").withColumn("day", F.explode(F.sequence(day(F.col("since")), day(F.col("until") - 1))))

    groups = host_group_sets(hosts)
    listed = maintenances.groupBy("maintenanceid").agg(
        F.array_distinct(F.flatten(F.collect_list("groupids"))).alias("listed"))
    direct = maintenances.select("maintenanceid", F.explode("hostids").alias("target")).distinct().join(
        listed, "maintenanceid").join(groups.withColumnRenamed("hostid", "target"), "target", "left").where(
        ~F.coalesce(F.arrays_overlap("groupids", "listed"), F.lit(False)))
    targets = listed.select("maintenanceid", "listed", F.lit("group").alias("kind"), F.explode("listed").alias(
        "target")).unionByName(direct.select("maintenanceid", "listed", F.lit("host").alias("kind"), "target"))

    on_hosts = trigger_hosts(triggers, items).withColumnRenamed("triggerid", "objectid").join(groups, "hostid", "left")
    found = problems.select("eventid", "objectid", "clock").distinct().join(on_hosts, "objectid")
    target = lambda kind, of: F.struct(F.lit(kind).alias("kind"), of.alias("target"))
    sought = F.concat(F.array(target("host", F.col("hostid"))), F.transform(
        F.coalesce("groupids", F.array().cast("array<bigint>")), lambda g: target("group", g)))
    return found.select("eventid", "hostid", "clock", "groupids", day(F.col("clock")).alias("day"), F.inline(sought)).join(
        targets.join(periods, "maintenanceid"), ["kind", "target", "day"]).where(
        (F.col("since") <= F.col("clock")) & (F.col("clock") < F.col("until")) & (
            (F.col("kind") == "host") | first_shared(F.col("target"), F.col("groupids"), F.col("listed")))).select(
        "eventid", "hostid", "maintenanceid", "first_start", "maintenance_type")


# ---------------------------------------------------------------------------
# Event log load
# ---------------------------------------------------------------------------

def event_load_rows(events: DataFrame) -> DataFrame:
    """Every event once with ``event_date`` (UTC date of ``clock``), ``status`` (clean or
    quarantine) and the quarantine ``reason``.

    Range-partitioning on (date, eventid) puts each date in few tasks, splits a
    large date over several, and serves the dedup of copies in the same shuffle;
    clean and quarantined rows come out of the same single pass over the log.
    """
    reason = (F.when(~F.col("value").isin(0, 1), F.lit("value not 0 or 1"))
              .when(~F.col("acknowledged").isin(0, 1), F.lit("acknowledged not 0 or 1"))
              .when(~F.col("severity").between(0, 5), F.lit("severity outside 0..5"))
              .when(~F.col("source").isin(0, 1, 2, 3), F.lit("unknown source")))
    return (events.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
            .withColumn("event_date", utc_date("clock"))
            .repartitionByRange("event_date", "eventid")
            .dropDuplicates(["event_date", "eventid"]))


def event_load_split(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one per eventid, with ``event_date``) and quarantined rows with a reason."""
    rows = event_load_rows(events)
    clean = rows.filter(F.col("status") == "clean").drop("reason", "status")
    quarantine = rows.filter(F.col("status") == "quarantine").drop("status")
    return clean, quarantine


def problems_by_template(problems: DataFrame, triggers: DataFrame, items: DataFrame,
                         hosts: DataFrame) -> DataFrame:
    """Problems per originating template: the host of the parent trigger each problem's
    trigger was inherited from, with the distinct inheriting triggers and hosts involved."""
    parents = triggers.filter(F.col("templateid").isNotNull()).select(
        F.col("triggerid").alias("objectid"), F.col("templateid").alias("parentid"))
    origin = trigger_hosts(triggers, items).select(
        F.col("triggerid").alias("parentid"), F.col("hostid").alias("template_hostid"))
    inherited = problems.select("eventid", "objectid").join(parents, "objectid") \
        .join(origin, "parentid")
    on_hosts = trigger_hosts(triggers, items).select(
        F.col("triggerid").alias("objectid"), "hostid")
    counted = inherited.join(on_hosts, "objectid", "left").groupBy("template_hostid").agg(
        F.countDistinct("eventid").alias("problems"),
        F.countDistinct("objectid").alias("triggers"),
        F.countDistinct("hostid").alias("hosts"))
    return counted.join(hosts.select(F.col("hostid").alias("template_hostid"),
                                     F.col("host").alias("template")), "template_hostid", "left") \
        .select("template_hostid", "template", "problems", "triggers", "hosts")
