"""Maintenance board, calendar and planned-work jobs over one snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.functions.text import has_word_char
from opslens.operators import maintenance as mops
from opslens.operators import planned_work as pw
from opslens.plans.problems import DEFAULT_AS_OF, DEFAULT_TZ
from opslens.session import fresh_path
from opslens.sources.planned_work import read_planned_work_csv
from opslens.sources.sinks import write_and_read, write_table
from opslens.sources.tables import Tables

# Work date of the shipped planned-work spreadsheets.
DEFAULT_WORK_DATE = "2026-01-05"
# Keyword of owner lines in maintenance descriptions ("responsible").
DEFAULT_MARKER = "Ответственный"


def maintenance_board(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                      tz: str = DEFAULT_TZ, out_path: str | None = None) -> DataFrame:
    """Current and upcoming maintenance periods with time left and colour band,
    written as a table (to ``out_path`` or a new path in the work folder)."""
    board = mops.maintenance_board(Tables(spark, base_dir).maintenances, as_of, tz)
    return write_and_read(board, out_path or fresh_path(spark, "maintenance_board"))


def maintenance_board_legacy(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """The board with the original calendar-interval minute formula, for comparison."""
    return mops.maintenance_board(Tables(spark, base_dir).maintenances, as_of, tz, legacy=True)


def maintenance_annotations(spark: SparkSession, base_dir: str,
                            marker: str = DEFAULT_MARKER) -> DataFrame:
    """Plan item numbers, contact mail lines and owner lines mined from descriptions."""
    return mops.maintenance_annotations(Tables(spark, base_dir).maintenances, marker)


def _orders(t: Tables) -> DataFrame:
    return t.work_orders.dropDuplicates(["work_id"])


def maintenance_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing maintenances matching each work order's plan name by name or description start."""
    t = Tables(spark, base_dir)
    work = _orders(t).filter(has_word_char("plan_name"))
    return mops.maintenance_match(work, t.maintenances)


def range_month_segments(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each one-time period's local date range split into one segment per month."""
    ranges = mops.period_ranges(Tables(spark, base_dir).maintenances, tz)
    return mops.range_month_segments(ranges)


def range_calendar_days(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every day of each month a period's local date range touches, with week data."""
    ranges = mops.period_ranges(Tables(spark, base_dir).maintenances, tz)
    return mops.range_calendar_days(ranges).drop("month_start")


def range_week_grid(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Month-view week grid of each period's local date range."""
    ranges = mops.period_ranges(Tables(spark, base_dir).maintenances, tz)
    return mops.range_week_grid(ranges)


def planned_work_scan(spark: SparkSession, base_dir: str, work_date: str = DEFAULT_WORK_DATE,
                      dropped_path: str | None = None, csv_path: str | None = None,
                      encoding: str = "UTF-8") -> DataFrame:
    """The day's readable work orders; rows with an unreadable start date are reported.

    Reads the ``work_orders`` table, or the ``;`` CSV exports under ``csv_path``.
    """
    orders = (read_planned_work_csv(spark, csv_path, encoding) if csv_path
              else Tables(spark, base_dir).work_orders)
    kept, dropped = pw.planned_work_scan(orders, work_date)
    write_table(dropped, dropped_path or fresh_path(spark, "planned_work_dropped"))
    return kept


def planned_work_windows(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                         tz: str = DEFAULT_TZ, reject_path: str | None = None) -> DataFrame:
    """Window of every readable work order; unreadable schedules go to a reject table."""
    work = pw.readable(_orders(Tables(spark, base_dir)))
    accepted, rejected = pw.planned_work_windows(work, as_of, tz)
    write_table(rejected, reject_path or fresh_path(spark, "planned_work_rejects"))
    return accepted


def planned_work_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each work order's host list and host group resolved to ids, plus unmatched names."""
    t = Tables(spark, base_dir)
    return pw.planned_work_targets(_orders(t), t.hosts)


def _change_plan(spark: SparkSession, base_dir: str, work_date: str, as_of: int,
                 tz: str) -> tuple[DataFrame, DataFrame, Tables]:
    t = Tables(spark, base_dir)
    day_orders, _ = pw.planned_work_scan(t.work_orders, work_date)
    windows, rejected = pw.planned_work_windows(day_orders, as_of, tz)
    targets = pw.planned_work_targets(day_orders, t.hosts)
    matches = mops.maintenance_match(day_orders.filter(has_word_char("plan_name")),
                                     t.maintenances)
    plan = pw.planned_work_change_plan(day_orders, windows, targets, matches, t.maintenances)
    return plan, rejected, t


def planned_work_change_plan(spark: SparkSession, base_dir: str,
                             work_date: str = DEFAULT_WORK_DATE, as_of: int = DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ, out_path: str | None = None,
                             reject_path: str | None = None) -> DataFrame:
    """Dry run: the plan table is written; nothing else changes."""
    plan, rejected, _ = _change_plan(spark, base_dir, work_date, as_of, tz)
    write_table(rejected, reject_path or fresh_path(spark, "change_plan_rejects"))
    out_path = out_path or fresh_path(spark, "change_plan")
    write_table(plan, out_path)
    return spark.read.parquet(out_path)


def maintenance_apply(spark: SparkSession, base_dir: str, work_date: str = DEFAULT_WORK_DATE,
                      as_of: int = DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                      out_path: str | None = None) -> DataFrame:
    """Apply the day's change plan and write the next maintenance snapshot to a new path.

    The dry-run plan is written first and the stored plan is applied, so the
    plan is computed once and the applied plan is the one that was recorded.
    """
    out_path = out_path or fresh_path(spark, "maintenances_next")
    plan = planned_work_change_plan(spark, base_dir, work_date, as_of, tz,
                                    out_path=f"{out_path}_plan")
    next_snapshot, rejected = pw.maintenance_apply(Tables(spark, base_dir).maintenances, plan)
    write_table(rejected, f"{out_path}_rejects")
    write_table(next_snapshot, out_path)
    return spark.read.parquet(out_path)


def planned_work_uncovered(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """Planned work whose hosts no one-time maintenance period covers for the whole window."""
    t = Tables(spark, base_dir)
    orders = pw.readable(_orders(t))
    windows, _ = pw.planned_work_windows(orders, as_of, tz)
    targets = pw.planned_work_targets(orders, t.hosts)
    return pw.planned_work_uncovered(windows, targets, t.maintenances, t.hosts)
