"""Jobs that apply administrators' requests to a snapshot folder.

Each job writes the next snapshot and the rejected requests, with a reason, to
new paths and returns the resulting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import requests as ops
from opslens.session import fresh_path
from opslens.sources.sinks import write_and_read, write_table
from opslens.sources.tables import Tables

DEFAULT_TZ = "Europe/Moscow"


def account_changes_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create users and user groups, update and delete users; all resulting users and groups."""
    t = Tables(spark, base_dir)
    users, groups, rejected = ops.account_changes(t.access_users, t.user_groups, t.admin_requests)
    out_dir = out_dir or fresh_path(spark, "account_changes")
    write_table(rejected, f"{out_dir}/rejected")
    return ops.account_rows(write_and_read(users, f"{out_dir}/access_users"),
                            write_and_read(groups, f"{out_dir}/user_groups"))


def maintenance_changes_apply(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ,
                              out_dir: str | None = None) -> DataFrame:
    """Rename, retarget and extend maintenances and replace or add periods; all resulting maintenances."""
    t = Tables(spark, base_dir)
    maintenances, rejected = ops.maintenance_changes(t.maintenances, t.admin_requests, tz)
    out_dir = out_dir or fresh_path(spark, "maintenance_changes")
    write_table(rejected, f"{out_dir}/rejected")
    return ops.maintenance_rows(write_and_read(maintenances, f"{out_dir}/maintenances"))


def dashboard_membership_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add, change and remove team and organization members; all resulting memberships."""
    t = Tables(spark, base_dir)
    memberships, rejected = ops.membership_changes(t.dashboard_users, t.admin_requests)
    out_dir = out_dir or fresh_path(spark, "membership_changes")
    write_table(rejected, f"{out_dir}/rejected")
    memberships = write_and_read(memberships, f"{out_dir}/memberships")
    write_table(ops.users_with_memberships(t.dashboard_users, memberships), f"{out_dir}/dashboard_users")
    return memberships


def dashboard_grants_replace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the grants of the dashboards that requests name; all distinct resulting grants."""
    t = Tables(spark, base_dir)
    dashboards, rejected = ops.dashboard_grant_changes(t.dashboards, t.admin_requests)
    out_dir = out_dir or fresh_path(spark, "grant_changes")
    write_table(rejected, f"{out_dir}/rejected")
    written = write_and_read(dashboards, f"{out_dir}/dashboards")
    return written.selectExpr("dashboard_id", "inline(grants)").distinct()
