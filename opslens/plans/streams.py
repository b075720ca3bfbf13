"""Streaming jobs over the landing tables.

Each job reads its landing table as a file stream, runs with a checkpoint
in the shared work folder and, by default, processes everything that has
landed (``availableNow``) before returning the table it maintains.  With
``processing_time`` set the same functions start a continuous query and
return it; a restart from the same checkpoint neither repeats nor loses a
message.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from opslens.operators import alerts as al
from opslens.operators import maintenance as mops
from opslens.operators import problems as pops
from opslens.plans.problems import DEFAULT_AS_OF, DEFAULT_TZ
from opslens.session import fresh_path
from opslens.sources import schemas
from opslens.sources.tables import Tables
from opslens.streaming import runner
from opslens.streaming.merged import MergedTable
from opslens.streaming.newest import changed_triggers


def _landing(spark: SparkSession, base_dir: str, name: str = "landed_messages") -> DataFrame:
    return runner.stream_table(spark, base_dir, name, schemas.TABLES[name])


def _dirs(spark: SparkSession, label: str, out_dir: str | None, checkpoint: str | None):
    out_dir = out_dir or fresh_path(spark, label)
    return out_dir, checkpoint or f"{out_dir}/_checkpoint"


def alert_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 checkpoint: str | None = None, processing_time: str | None = None
                 ) -> DataFrame | StreamingQuery:
    """One row per kept alert of each landed envelope; unparsable bodies are quarantined."""
    out_dir, checkpoint = _dirs(spark, "alert_events", out_dir, checkpoint)

    def rows(batch):
        return al.alert_events(al.alert_envelopes(batch)[0])

    def quarantine(batch):
        return al.alert_envelopes(batch)[1]

    q = runner.split_stream(_landing(spark, base_dir), {"events": rows, "quarantine": quarantine},
                            out_dir, checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return runner.read_split(spark, out_dir, "events")


def alert_digests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None, processing_time: str | None = None
                 ) -> DataFrame | StreamingQuery:
    """Chat outbox: one digest per valid envelope, appended to a durable table."""
    out_dir, checkpoint = _dirs(spark, "alert_outbox", out_dir, checkpoint)
    digests = al.alert_digests(al.alert_envelopes(_landing(spark, base_dir))[0])
    q = runner.append_stream(digests, f"{out_dir}/outbox", checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/outbox")


def alert_group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail summary per envelope (a stateless transform; batch form)."""
    envelopes, _ = al.alert_envelopes(Tables(spark, base_dir).landed_messages)
    return al.alert_group_summary(envelopes)


def trap_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                checkpoint: str | None = None, processing_time: str | None = None
                 ) -> DataFrame | StreamingQuery:
    """Parsed SNMP traps appended to the trap log."""
    out_dir, checkpoint = _dirs(spark, "trap_log", out_dir, checkpoint)
    q = runner.append_stream(al.trap_events(_landing(spark, base_dir)), f"{out_dir}/traps",
                             checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/traps")


def delivery_outcomes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None, processing_time: str | None = None
                 ) -> DataFrame | StreamingQuery:
    """Send/Error log of chat delivery receipts; unparsable receipts are quarantined."""
    out_dir, checkpoint = _dirs(spark, "delivery_log", out_dir, checkpoint)
    q = runner.split_stream(
        _landing(spark, base_dir),
        {"log": lambda b: al.delivery_outcomes(b)[0], "quarantine": lambda b: al.delivery_outcomes(b)[1]},
        out_dir, checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return runner.read_split(spark, out_dir, "log")


def event_log_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   checkpoint: str | None = None, processing_time: str | None = None
                 ) -> DataFrame | StreamingQuery:
    """Durable append-only log of every alert digest, trap and receipt record."""
    out_dir, checkpoint = _dirs(spark, "event_log", out_dir, checkpoint)
    q = runner.append_stream(event_log_stream(_landing(spark, base_dir)), f"{out_dir}/log",
                             checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/log")


def event_log_stream(messages: DataFrame) -> DataFrame:
    """``(message_id, kind, received_at, record)`` for alert, trap and receipt messages.

    Each message becomes its job's row serialised as JSON; the three parts
    come from the same stream, so one checkpoint covers the whole log.
    """
    def as_records(rows: DataFrame, kind: str) -> DataFrame:
        payload = [c for c in rows.columns if c != "received_at"]
        return rows.select("message_id", F.lit(kind).alias("kind"), "received_at",
                           F.to_json(F.struct(*payload)).alias("record"))

    envelopes, _ = al.alert_envelopes(messages)
    digests = al.alert_digests(envelopes, carry=["received_at"])
    traps = al.trap_events(messages)
    receipts, _ = al.delivery_outcomes(messages, carry=["received_at"])
    return (as_records(digests, "alert").unionByName(as_records(traps, "trap"))
            .unionByName(as_records(receipts, "receipt")))


def _distinct_messages(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/dedup", "path string, body string, first_id long, first_at timestamp, copies long",
                       {"first_id": F.min, "first_at": F.min, "copies": F.sum})


def message_redelivery_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None,
                             processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """One row per distinct (path, body) with first arrival and copy count; no lateness cut.

    Each batch adds its own messages' counts to a merged table and holds no
    state; ``distinct_messages`` reads it while the stream runs.
    """
    out_dir, checkpoint = _dirs(spark, "redelivery_dedup", out_dir, checkpoint)
    table = _distinct_messages(out_dir)
    q = runner.batch_stream(_landing(spark, base_dir), lambda batch, n: table.add(al.redelivery_dedup(batch), n),
                            checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return table.read(spark)


def distinct_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages counted so far by ``message_redelivery_dedup`` with this ``out_dir``."""
    return _distinct_messages(out_dir).read(spark)


def alert_storm_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None,
                         processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Session windows of alert envelopes per receiver, 10-minute gap."""
    out_dir, checkpoint = _dirs(spark, "alert_sessions", out_dir, checkpoint)
    envelopes, _ = al.alert_envelopes(_landing(spark, base_dir))
    q = runner.refresh_stream(al.alert_storm_sessions(envelopes), f"{out_dir}/sessions",
                              checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/sessions")


def trap_rate_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None,
                      processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Trap counts per source address over 15-minute windows sliding by 5 minutes.

    Each batch adds its five-minute panes to a merged table, late traps to their
    own; ``trap_rates`` reads the windows while the stream runs.
    """
    out_dir, checkpoint = _dirs(spark, "trap_rates", out_dir, checkpoint)
    table = _trap_panes(out_dir)
    traps = al.trap_events(_landing(spark, base_dir))
    q = runner.batch_stream(traps, lambda batch, n: table.add(al.trap_panes(batch), n), checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return trap_rates(spark, out_dir)


def _trap_panes(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/panes", "source_address string, pane timestamp, traps long, oids array<string>",
                       {"traps": F.sum, "oids": al.united})


def trap_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows that ``trap_rate_windows`` with this ``out_dir`` has so far."""
    return al.trap_rate_windows(_trap_panes(out_dir).read(spark))


def trap_spread_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None,
                        processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """How many senders each kind of trap has over a rolling day, within some 2 %.

    Each batch adds hourly sketches to a merged table; late and repeated traps
    count in their own hour.  ``trap_spread`` reads it while the stream runs.
    """
    out_dir, checkpoint = _dirs(spark, "trap_spread", out_dir, checkpoint)
    table = _hourly_senders(out_dir)
    traps = al.trap_events(_landing(spark, base_dir))
    q = runner.batch_stream(traps, lambda batch, n: table.add(al.trap_senders(batch), n), checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return trap_spread(spark, out_dir)


def _hourly_senders(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/senders", "kind string, hour timestamp, senders binary", {"senders": F.hll_union_agg})


def trap_spread(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows that ``trap_spread_windows`` with this ``out_dir`` has so far."""
    return al.trap_spread_windows(_hourly_senders(out_dir).read(spark))


def event_rate_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       checkpoint: str | None = None,
                       processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Hourly problem and recovery counts per severity; each eventid counted once."""
    out_dir, checkpoint = _dirs(spark, "event_rates", out_dir, checkpoint)
    events = _landing(spark, base_dir, "trigger_events").dropDuplicates(["eventid"])
    q = runner.refresh_stream(al.event_rate_counts(events), f"{out_dir}/rates", checkpoint,
                              processing_time, finish=al.event_rate_rollup)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/rates")


def alert_delay_quantiles(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None,
                          processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Approximate delivery-delay quantiles per route."""
    out_dir, checkpoint = _dirs(spark, "alert_delays", out_dir, checkpoint)
    envelopes, _ = al.alert_envelopes(_landing(spark, base_dir))
    q = runner.refresh_stream(al.alert_delay_quantiles(al.alert_events(envelopes)),
                              f"{out_dir}/delays", checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return spark.read.parquet(f"{out_dir}/delays")


def _board_state(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/board", "objectid long, newest struct<clock: long, ns: int, eventid: long, "
                       "severity: int, name: string, hosts: array<string>>", {"newest": F.max})


def current_problem_stream(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                           tz: str = DEFAULT_TZ, out_dir: str | None = None,
                           checkpoint: str | None = None,
                           processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Streaming flagship board.

    Keyed state holds each trigger's newest event.  When it changes, the trigger's
    board rows are worked out anew and replace its old ones, so a batch costs as
    much as the triggers that changed in it.  With ``processing_time`` the board
    is up to date after every batch; ``served_problems`` reads it meanwhile.
    Triggers, items and hosts are read again for each batch; a change to them
    shows once the trigger has its next event.
    """
    out_dir, checkpoint = _dirs(spark, "problem_board", out_dir, checkpoint)
    events = _landing(spark, base_dir, "trigger_events").filter(
        (F.col("source") == 0) & (F.col("object") == 0))
    table = _board_state(out_dir)

    def update_board(changed: DataFrame, batch: int) -> None:
        t = Tables(changed.sparkSession, base_dir)
        changed = changed.persist()  # read twice, and each read would run the keyed state again
        table.add(pops.board_changes(changed, t.triggers, t.host_items, t.hosts), batch)
        changed.unpersist()

    q = runner.batch_stream(changed_triggers(events), update_board, checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return served_problems(spark, out_dir, as_of, tz)


def served_problems(spark: SparkSession, out_dir: str, as_of: int | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The board that ``current_problem_stream`` keeps in this ``out_dir``, with ages at ``as_of`` (default: now)."""
    shown = _board_state(out_dir).read(spark).select("objectid", "newest.*").withColumn("host", F.explode("hosts"))
    return pops.problem_board(shown, int(time.time()) if as_of is None else as_of, tz)


# Refresh period of the maintenance board when run continuously.
BOARD_REFRESH = "5 minutes"


def maintenance_board_refresh(spark: SparkSession, base_dir: str, as_of: int | None = DEFAULT_AS_OF,
                              tz: str = DEFAULT_TZ, out_dir: str | None = None,
                              checkpoint: str | None = None,
                              processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Recompute the maintenance board for every arriving maintenance snapshot.

    The board time of a snapshot is ``as_of`` when given, else the snapshot
    file's modification time.  Run continuously with
    ``processing_time=BOARD_REFRESH`` (five minutes, the dashboard's refresh
    period) and ``as_of=None`` so each snapshot uses its own time.
    """
    out_dir, checkpoint = _dirs(spark, "maintenance_board", out_dir, checkpoint)
    snaps = _landing(spark, base_dir, "maintenances").withColumn(
        "snapshot_time",
        F.lit(as_of).cast("bigint") if as_of is not None
        else F.unix_timestamp(F.col("_metadata.file_modification_time")))

    def outputs(batch):
        board = mops.maintenance_board(batch, F.col("snapshot_time"), tz)
        return board

    q = runner.split_stream(snaps, {"board": outputs}, out_dir, checkpoint, processing_time)
    if processing_time:
        return q
    runner.run(q)
    return runner.read_split(spark, out_dir, "board")
