"""Problem-board and event-log jobs over the snapshot tables of one folder.

Each job takes ``(spark, base_dir)`` plus its parameters, reads the tables it
needs with their declared schemas and returns the result DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import availability, graph, problems as ops
from opslens.session import fresh_path
from opslens.sources import schemas
from opslens.sources.sinks import write_and_read, write_table
from opslens.sources.tables import Tables

# Board time for the shipped snapshots: 2026-01-01 00:00 UTC.
DEFAULT_AS_OF = 1767225600
DEFAULT_TZ = "Europe/Moscow"
# Group-name prefix that scopes the open-problem view.
DEFAULT_GROUP_PREFIXES = ["MSK/"]
# Daily checkpoints of the trigger-state history.
STATE_FIRST_DAY, STATE_LAST_DAY = "2025-10-02", "2026-01-01"


def current_problems(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                     tz: str = DEFAULT_TZ, out_path: str | None = None) -> DataFrame:
    """Flagship board: hosts whose trigger's newest event is an unacknowledged problem.

    The board is written as a table (to ``out_path`` or a new path in the
    work folder) and returned from storage.
    """
    t = Tables(spark, base_dir)
    board = ops.current_problems(t.trigger_events, t.triggers, t.host_items, t.hosts, as_of, tz)
    return write_and_read(board, out_path or fresh_path(spark, "problem_board"))


def open_problems(spark: SparkSession, base_dir: str, prefixes: list[str] | None = None,
                  as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Open unacknowledged problems in a group scope, minus dependency-suppressed ones."""
    t = Tables(spark, base_dir)
    return ops.open_problems(t.problems, t.triggers, t.host_items, t.hosts,
                             prefixes or DEFAULT_GROUP_PREFIXES, as_of)


def trigger_event_load(spark: SparkSession, base_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Clean, deduplicate and date-partition the event log; quarantine invalid rows.

    One pass over the raw log writes both sub-tables: the event table under
    ``<out_path>/status=clean`` and invalid rows with a reason under
    ``<out_path>/status=quarantine``, each partitioned by date and load.  A
    later load into the same path replaces the dates that it brings: its files
    join the table and older loads of those dates no longer count
    (``loaded_events``).  Other dates stay untouched and no file is deleted.
    """
    rows = ops.event_load_rows(Tables(spark, base_dir).trigger_events)
    out_path = out_path or fresh_path(spark, "trigger_events_load")
    write_table(rows.withColumn("load", F.lit(time.time_ns())), out_path,
                partition_by=["status", "event_date", "load"], mode="append")
    return loaded_events(spark, out_path).select([c for c in rows.columns if c not in ("reason", "status")])


def loaded_events(spark: SparkSession, path: str, status: str = "clean") -> DataFrame:
    """Events of a loaded event table, from the latest load of each date."""
    schema = f"{schemas.TRIGGER_EVENTS}, reason STRING, status STRING, event_date DATE, load BIGINT"
    stored = spark.read.schema(schema).parquet(path)
    latest = stored.groupBy("event_date").agg(F.max("load").alias("load"))
    return stored.filter(F.col("status") == status).join(latest, ["event_date", "load"]).drop("load")


def problems_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The problem table rebuilt from the event log, each problem with its first later recovery."""
    return ops.problems_from_events(Tables(spark, base_dir).trigger_events)


def trigger_state_at(spark: SparkSession, base_dir: str, first_day: str = STATE_FIRST_DAY,
                     last_day: str = STATE_LAST_DAY) -> DataFrame:
    """Each trigger's state at every daily checkpoint, from its latest earlier event."""
    t = Tables(spark, base_dir)
    return ops.trigger_state_at(t.trigger_events, t.triggers, first_day, last_day)


def dependency_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upstream trigger reachable through dependencies, with the shortest hop count."""
    return graph.dependency_closure(Tables(spark, base_dir).triggers)


def root_cause_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unresolved problem, the count of transitively upstream triggers also in problem."""
    t = Tables(spark, base_dir)
    return graph.root_cause_problems(t.problems, t.triggers)


def flapping_triggers(spark: SparkSession, base_dir: str, min_changes: int = 10) -> DataFrame:
    """Trigger-days with at least ``min_changes`` state changes."""
    return ops.flapping_triggers(Tables(spark, base_dir).trigger_events, min_changes)


def problems_during_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems that started inside a one-time maintenance period covering their host."""
    t = Tables(spark, base_dir)
    return ops.problems_during_maintenance(t.problems, t.triggers, t.host_items, t.hosts,
                                           t.maintenances)


def host_availability(spark: SparkSession, base_dir: str, first_month: str = "2025-10-01",
                      last_month: str = "2025-12-01", as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per monitored host and month, time lost to serious problems outside planned maintenance."""
    t = Tables(spark, base_dir)
    return availability.host_availability(t.problems, t.triggers, t.host_items, t.hosts, t.maintenances,
                                          first_month, last_month, as_of)


def problem_duration_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and severity: open and resolved problems, mean and longest resolution."""
    t = Tables(spark, base_dir)
    return ops.problem_duration_by_group(t.problems, t.triggers, t.host_items, t.hosts)


def problem_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate resolution-time quantiles per severity."""
    return ops.problem_duration_quantiles(Tables(spark, base_dir).problems)


def distinct_firing_triggers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct problem triggers per group and UTC day."""
    t = Tables(spark, base_dir)
    return ops.distinct_firing_triggers_approx(t.problems, t.triggers, t.host_items, t.hosts)


def problem_counts_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problem counts over every grouping of UTC day and severity."""
    return ops.problem_counts_cube(Tables(spark, base_dir).problems)


def top_noisy_hosts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most problems and each one's most frequent trigger."""
    t = Tables(spark, base_dir)
    return ops.top_noisy_hosts(t.problems, t.triggers, t.host_items, t.hosts, k)


def trigger_state_merge(spark: SparkSession, base_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Write the next triggers snapshot to a new path and report which triggers changed."""
    t = Tables(spark, base_dir)
    merged = write_and_read(ops.trigger_state_merge(t.triggers, t.trigger_events),
                            fresh_path(spark, "trigger_changes"))
    out_path = out_path or fresh_path(spark, "triggers_next")
    write_table(merged.drop("changed"), out_path)
    return merged.select("triggerid", "value", "lastchange", "changed")


def problems_by_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which templates' inherited triggers raise the most problems."""
    t = Tables(spark, base_dir)
    return ops.problems_by_template(t.problems, t.triggers, t.host_items, t.hosts)
