"""Landed alert, trap and receipt messages turned into rows.

Every function here is a stateless row transform (or a keyed aggregation)
that works the same on a batch DataFrame and on a streaming one, so the
streaming jobs and their batch checks share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.text import is_json_document

# Alert webhook envelope, as posted by the alert router.
ALERT_ENVELOPE = (
    "receiver STRING, status STRING, "
    "alerts ARRAY<STRUCT<status: STRING, labels: MAP<STRING, STRING>, "
    "annotations: MAP<STRING, STRING>, startsAt: STRING, endsAt: STRING, "
    "generatorURL: STRING, fingerprint: STRING>>, "
    "groupLabels MAP<STRING, STRING>, commonLabels MAP<STRING, STRING>, "
    "commonAnnotations MAP<STRING, STRING>, externalURL STRING, version STRING, "
    "groupKey STRING, truncatedAlerts INT"
)

# Chat delivery receipt: a send confirmation or an error.
RECEIPT = "createdAt STRING, chatRoomId STRING, status_code INT, message STRING"

# Alert time that means "not set".
ZERO_TIME_PREFIX = "0001-01-01"

FIRING_ICON, RESOLVED_ICON = "🔥", "💧"

DIGEST_ENTRIES = ("array<struct<kind:string,alertname:string,instance:string,starts_at:string,"
                  "ends_at:string,summary:string,description:string>>")

# Trap varbinds that carry the real source address of a forwarded trap.
TRAP_ADDRESS_OIDS = ["snmpTrapAddress.0", "1.3.6.1.6.3.18.1.3.0"]

# Size of the sketches of distinct trap senders, as a power of two.
SENDER_SKETCH_BITS = 14


def alert_envelopes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed alert envelopes of ``/api/...`` messages, and the unparsable ones."""
    api = messages.filter(F.col("path").startswith("/api/"))
    parsed = api.withColumn("ok", is_json_document(F.col("body"))) \
        .withColumn("env", F.from_json("body", ALERT_ENVELOPE))
    good = parsed.filter(F.col("ok") & F.col("env").isNotNull()).select(
        "message_id", "received_at", "path",
        F.regexp_extract("path", r"^/api/([^/]+)", 1).alias("route"), "env")
    bad = parsed.filter(~F.col("ok") | F.col("env").isNull()).select(
        "message_id", "received_at", "path", "body", F.lit("unparsable alert envelope").alias("reason"))
    return good, bad


def _alert_time(s: Column) -> Column:
    return F.when(s.startswith(ZERO_TIME_PREFIX), F.lit(None).cast("timestamp")) \
        .otherwise(F.try_to_timestamp(s))


def _kept_alert(envelope_status: Column, alert_status: Column) -> Column:
    return (F.when(envelope_status == "firing", alert_status.isin("firing", "resolved"))
            .when(envelope_status == "resolved", alert_status == "resolved")
            .otherwise(F.lit(False)))


def alert_events(envelopes: DataFrame) -> DataFrame:
    """One row per kept alert: a firing envelope keeps firing and resolved alerts,
    a resolved one only resolved alerts, any other none."""
    rows = envelopes.select("message_id", "received_at", "route", "env",
                            F.posexplode("env.alerts").alias("pos", "a"))
    rows = rows.filter(_kept_alert(F.col("env.status"), F.col("a.status")))
    return rows.select(
        "message_id", F.col("pos").cast("int").alias("pos"), "received_at", "route",
        F.col("env.receiver").alias("receiver"), F.col("a.status").alias("status"),
        F.col("a.labels").getItem("alertname").alias("name"),
        F.col("a.labels").getItem("instance").alias("instance"),
        F.col("a.labels").getItem("severity").alias("severity"),
        F.col("a.annotations").getItem("summary").alias("summary"),
        F.col("a.annotations").getItem("description").alias("description"),
        _alert_time(F.col("a.startsAt")).alias("starts_at"),
        _alert_time(F.col("a.endsAt")).alias("ends_at"))


def _entry(kind: str, a: Column, starts: bool, ends: bool, notes: bool) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(
        F.lit(kind).alias("kind"),
        a["labels"].getItem("alertname").alias("alertname"),
        a["labels"].getItem("instance").alias("instance"),
        (a["startsAt"] if starts else null).alias("starts_at"),
        (a["endsAt"] if ends else null).alias("ends_at"),
        (a["annotations"].getItem("summary") if notes else null).alias("summary"),
        (a["annotations"].getItem("description") if notes else null).alias("description"))


def _render(icon: Column, status: Column, receiver: Column, entries: Column) -> Column:
    def line(e: Column) -> Column:
        parts = F.array(
            F.concat(F.lit("["), e["kind"], F.lit("] "), F.coalesce(e["alertname"], F.lit("")),
                     F.lit(" "), F.coalesce(e["instance"], F.lit(""))),
            F.when(e["starts_at"].isNotNull(), F.concat(F.lit("Start: "), e["starts_at"])),
            F.when(e["ends_at"].isNotNull(), F.concat(F.lit("End: "), e["ends_at"])),
            F.when(e["summary"].isNotNull(), F.concat(F.lit("Summary: "), e["summary"])),
            F.when(e["description"].isNotNull(), F.concat(F.lit("Description: "), e["description"])))
        return F.array_join(parts, "\n")
    header = F.concat_ws(" ", icon, status, F.coalesce(receiver, F.lit("")))
    return F.concat_ws("\n\n", header, F.array_join(F.transform(entries, line), "\n\n"))


def alert_digests(envelopes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One chat digest per envelope: icon, upper-case status, receiver, then firing
    entries before resolved ones, and the rendered text.  ``carry`` names extra
    input columns passed through unchanged."""
    status = F.col("env.status")
    alerts = F.coalesce(F.col("env.alerts"), F.array())
    firing = F.filter(alerts, lambda a: a["status"] == "firing")
    resolved = F.filter(alerts, lambda a: a["status"] == "resolved")
    in_firing = F.concat(
        F.transform(firing, lambda a: _entry("firing", a, True, False, True)),
        F.transform(resolved, lambda a: _entry("resolved", a, True, True, False)))
    in_resolved = F.transform(resolved, lambda a: _entry("resolved", a, False, True, True))
    entries = (F.when(status == "firing", in_firing).when(status == "resolved", in_resolved)
               .otherwise(F.array().cast(DIGEST_ENTRIES)))
    icon = F.when(status == "firing", F.lit(FIRING_ICON)).otherwise(F.lit(RESOLVED_ICON))
    out = envelopes.select(
        "message_id", "route", icon.alias("icon"), F.upper(status).alias("status_upper"),
        F.col("env.receiver").alias("receiver"), entries.alias("entries"), *(carry or []))
    return out.withColumn("text", _render(F.col("icon"), F.col("status_upper"),
                                          F.col("receiver"), F.col("entries")))


def _sorted_entries(m: Column) -> Column:
    return F.array_sort(F.coalesce(F.map_entries(m), F.array().cast(
        "array<struct<key:string,value:string>>")))


def alert_group_summary(envelopes: DataFrame) -> DataFrame:
    """Per envelope: alert counts, sorted group labels, leftover common labels and
    the mail subject line."""
    alerts = F.coalesce(F.col("env.alerts"), F.array())
    group = F.col("env.groupLabels")
    common = F.col("env.commonLabels")
    group_entries = _sorted_entries(group)
    extra = _sorted_entries(F.map_filter(
        common, lambda k, v: ~F.array_contains(F.coalesce(F.map_keys(group), F.array().cast("array<string>")), k)))
    firing = F.size(F.filter(alerts, lambda a: a["status"] == "firing"))
    prefix = F.when(F.col("env.status") == "firing",
                    F.concat(F.lit(f"[ {FIRING_ICON}FIRING:"), firing.cast("string"), F.lit(" ]"))) \
        .otherwise(F.lit(f"[{RESOLVED_ICON}RESOLVED]"))
    values = F.array_join(F.transform(group_entries, lambda e: e["value"]), " ")
    longer = (F.length(F.coalesce(common.getItem("alertname"), F.lit("")))
              > F.length(F.coalesce(group.getItem("alertname"), F.lit(""))))
    leftover = F.when(longer, F.concat(
        F.lit("("), F.array_join(F.transform(extra, lambda e: e["value"]), " "), F.lit(")"))) \
        .otherwise(F.lit(""))
    subject = F.rtrim(F.concat_ws(" ", prefix, values, leftover))
    return envelopes.select(
        "message_id",
        F.size(alerts).alias("total"), firing.alias("firing"),
        F.size(F.filter(alerts, lambda a: a["status"] == "resolved")).alias("resolved"),
        group_entries.alias("group_labels"), extra.alias("extra_labels"), subject.alias("subject"))


def trap_events(messages: DataFrame) -> DataFrame:
    """One row per trap text: host line, sender, source address and ordered varbinds.

    The source address is the text inside the last ``[...]`` before ``->`` in
    the sender line, unless a later varbind carries the forwarded address;
    the last such varbind wins.
    """
    traps = messages.filter(F.col("path") == "/traps/snmptrapd")
    lines = F.split(F.col("body"), r"\r?\n")
    rest = F.filter(F.slice(lines, 3, 1 << 30), lambda s: F.trim(s) != "")
    varbinds = F.transform(rest, lambda s: F.struct(
        F.regexp_extract(s, r"^(\S*)", 1).alias("oid"),
        F.regexp_extract(s, r"^\S*\s+(.*)$", 1).alias("value")))
    sender = F.get(lines, 1)
    before_arrow = F.substring_index(sender, "->", 1)
    from_sender = F.regexp_extract(before_arrow, r".*\[([^\]]*)\]", 1)
    overrides = F.filter(varbinds, lambda v: v["oid"].contains(TRAP_ADDRESS_OIDS[0])
                         | v["oid"].contains(TRAP_ADDRESS_OIDS[1]))
    override = F.get(F.reverse(overrides), 0)["value"]
    return traps.select(
        "message_id", "received_at", F.get(lines, 0).alias("host_line"), sender.alias("sender"),
        F.coalesce(override, F.when(from_sender != "", from_sender)).alias("source_address"),
        varbinds.alias("varbinds"))


def delivery_outcomes(messages: DataFrame, carry: list[str] | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Chat delivery receipts to a Send/Error log, and unparsable receipts.
    ``carry`` names extra input columns passed through to the log."""
    rec = messages.filter(F.col("path") == "/receipts/chat") \
        .withColumn("ok", is_json_document(F.col("body"))) \
        .withColumn("r", F.from_json("body", RECEIPT))
    good = rec.filter(F.col("ok") & F.col("r").isNotNull())
    sent = F.col("r.createdAt").isNotNull()
    created = F.regexp_extract(F.col("r.createdAt"), r"^(\d{1,10})", 1)
    log = good.select(
        "message_id",
        F.when(sent, "Send").otherwise("Error").alias("outcome"),
        F.when(sent, F.timestamp_seconds(created.cast("bigint"))).otherwise(F.col("received_at"))
        .alias("at"),
        F.when(sent, F.col("r.chatRoomId")).alias("room"),
        F.when(~sent, F.col("r.status_code")).alias("status_code"),
        F.when(~sent, F.col("r.message")).alias("message"), *(carry or []))
    bad = rec.filter(~F.col("ok") | F.col("r").isNull()).select(
        "message_id", "received_at", "path", "body", F.lit("unparsable receipt").alias("reason"))
    return log, bad


# ---------------------------------------------------------------------------
# Keyed aggregations (batch or streaming, complete output)
# ---------------------------------------------------------------------------

def redelivery_dedup(messages: DataFrame) -> DataFrame:
    """One row per distinct (path, body) with first id, first arrival and copy count."""
    return messages.groupBy("path", "body").agg(
        F.min("message_id").alias("first_id"), F.min("received_at").alias("first_at"),
        F.count(F.lit(1)).alias("copies"))


def alert_storm_sessions(envelopes: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Bursts of envelopes per receiver: a session continues while each envelope
    follows the previous within less than ``gap_seconds``."""
    alerts = F.coalesce(F.col("env.alerts"), F.array())
    per_env = envelopes.select(
        F.col("env.receiver").alias("receiver"), "received_at",
        F.size(alerts).alias("n_alerts"),
        F.size(F.filter(alerts, lambda a: a["status"] == "firing")).alias("n_firing"))
    # A session window also takes in an envelope exactly one gap later, hence the shorter gap.
    return per_env.groupBy("receiver", F.session_window(
        "received_at", f"{gap_seconds * 1_000_000 - 1} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum("n_alerts").cast("bigint").alias("alerts"),
        F.sum("n_firing").cast("bigint").alias("firing_alerts")
    ).select("receiver", F.col("s.start").alias("session_start"),
             (F.col("s.end") + F.expr("interval 1 microsecond")).alias("session_end"),
             "envelopes", "alerts", "firing_alerts")


def trap_panes(traps: DataFrame, minutes: int = 5) -> DataFrame:
    """Trap counts and trap OIDs per source address and pane: ``(source_address, pane, traps, oids)``.

    Panes of different batches merge by adding ``traps`` and uniting ``oids``.
    """
    seconds = 60 * minutes
    oids = F.transform(F.filter("varbinds", lambda v: v["oid"].endswith("snmpTrapOID.0")), lambda v: v["value"])
    pane = F.timestamp_seconds(F.floor(F.unix_timestamp("received_at") / seconds) * seconds)
    return traps.select("source_address", pane.alias("pane"), oids.alias("oids")).groupBy("source_address", "pane").agg(
        F.count(F.lit(1)).alias("traps"), united("oids").alias("oids"))


def united(arrays: str) -> Column:
    """All distinct elements of the arrays in a group."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def trap_rate_windows(panes: DataFrame, minutes: int = 5, panes_per_window: int = 3) -> DataFrame:
    """Trap counts and distinct trap OIDs per source address over windows that slide by one pane."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(panes_per_window - 1)),
                         lambda back: F.timestamp_seconds(F.unix_timestamp("pane") - 60 * minutes * back))
    length = 60 * minutes * panes_per_window
    return panes.select("source_address", "traps", "oids", F.explode(starts).alias("window_start")).groupBy(
        "source_address", "window_start").agg(
        F.sum("traps").alias("traps"), F.size(united("oids")).cast("bigint").alias("distinct_oids")).select(
        "source_address", "window_start", F.timestamp_seconds(F.unix_timestamp("window_start") + length).alias("window_end"),
        "traps", "distinct_oids")


def trap_senders(traps: DataFrame) -> DataFrame:
    """Per trap kind and UTC hour, a sketch of the distinct source addresses: ``(kind, hour, senders)``.

    Sketches of the same hour and of different hours can be merged.  The estimate
    has a standard error of 0.8 %; small numbers are exact.
    """
    kinds = F.array_distinct(F.transform(
        F.filter("varbinds", lambda v: v["oid"].endswith("snmpTrapOID.0")), lambda v: v["value"]))
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("received_at") / 3600) * 3600)
    return (traps.where("source_address is not null").select(hour.alias("hour"), "source_address", F.explode(kinds).alias("kind"))
            .where("kind is not null").groupBy("kind", "hour")
            .agg(F.hll_sketch_agg("source_address", F.lit(SENDER_SKETCH_BITS)).alias("senders")))


def trap_spread_windows(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Approximate number of distinct senders of each trap kind over windows of ``hours`` that start every hour.

    Takes ``trap_senders``; a window merges its hours' sketches, so no trap is counted anew.
    """
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)),
                         lambda back: F.timestamp_seconds(F.unix_timestamp("hour") - 3600 * back))
    return hourly.select("kind", "senders", F.explode(starts).alias("window_start")).groupBy("kind", "window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders")).select(
        "kind", "window_start", F.timestamp_seconds(F.unix_timestamp("window_start") + 3600 * hours).alias("window_end"), "senders")


def event_rate_counts(events: DataFrame) -> DataFrame:
    """Per (UTC hour, severity, trigger): problem and recovery event counts.

    Keeping the trigger in the key bounds every aggregation buffer to one
    trigger's hour; :func:`event_rate_rollup` then counts distinct triggers
    with an ordinary aggregation.
    """
    ev = events.filter((F.col("source") == 0) & (F.col("object") == 0)) \
        .withColumn("t", F.timestamp_seconds("clock"))
    return ev.groupBy(F.window("t", "1 hour").alias("w"), "severity", "objectid").agg(
        F.count(F.when(F.col("value") == 1, 1)).alias("problems"),
        F.count(F.when(F.col("value") == 0, 1)).alias("recoveries"))


def event_rate_rollup(counts: DataFrame) -> DataFrame:
    """Hourly problem and recovery counts per severity, and distinct triggers."""
    return counts.groupBy(F.col("w.start").alias("window_start"), "severity").agg(
        F.sum("problems").cast("bigint").alias("problems"),
        F.sum("recoveries").cast("bigint").alias("recoveries"),
        F.count(F.lit(1)).alias("triggers"))


def event_rate_windows(events: DataFrame) -> DataFrame:
    """Hourly problem and recovery counts per severity, and distinct triggers."""
    return event_rate_rollup(event_rate_counts(events))


def alert_delay_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of the delay between alert start and envelope arrival."""
    delay = (F.unix_micros("received_at") - F.unix_micros("starts_at")) / 1e6
    rows = events.filter((F.col("status") == "firing") & F.col("starts_at").isNotNull())
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("route").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "route", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
