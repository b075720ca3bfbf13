"""Jobs on dashboards, their users and the notification actions of a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import actions, dashboards, inventory
from opslens.sources.tables import Tables


def dashboard_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folders and dashboards with their team, user and role grants."""
    return dashboards.dashboard_permissions(Tables(spark, base_dir).dashboards)


def dashboard_effective_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest permission of every dashboard user on every dashboard, and where it comes from."""
    t = Tables(spark, base_dir)
    return dashboards.effective_access(t.dashboards, t.dashboard_users)


def dashboard_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships of the users, teams and organizations that lookups name."""
    t = Tables(spark, base_dir)
    return dashboards.dashboard_lookup(t.admin_requests, t.dashboard_users)


def action_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification actions that refer to the hosts and host groups found by lookup requests."""
    t = Tables(spark, base_dir)
    found = inventory.entity_search(t.search_requests, inventory.searchable_fields(t.hosts))
    refs = found.where(F.col("entity").isin("host", "hostgroup")).select(
        "request_id", F.col("entity").alias("kind"), F.col("entity_id").alias("id"))
    return actions.action_references(t.actions, refs)


def action_reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that notification actions refer to, with those actions and whether it still exists."""
    t = Tables(spark, base_dir)
    return actions.action_reference_audit(t.actions, t.hosts, t.triggers, t.access_users, t.user_groups)


def alert_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people enabled actions target and reach for every unresolved problem."""
    t = Tables(spark, base_dir)
    return actions.alert_coverage(t.problems, t.triggers, t.host_items, t.hosts, t.actions,
                                  t.access_users, t.user_groups)
