"""Directory sync, dashboard team and archived-response jobs over one snapshot folder.

The sync plan is a dry run: it reads directory dumps and both access
snapshots and writes an audit table; ``directory_sync_apply`` writes the
next membership snapshot to a new path and never touches its input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import directory as d
from opslens.session import fresh_path, table_path
from opslens.sources import landed
from opslens.sources.sinks import write_and_read, write_table
from opslens.sources.tables import Tables

# Sync parameters: front-end access of new groups (2 = directory login),
# role of new users, and the group that receives users who left the directory.
DEFAULT_GUI_ACCESS = 2
DEFAULT_ROLE_ID = 1
HOLDING_GROUP = d.HOLDING_GROUP


def directory_membership_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory dump files to ``(group, user)`` membership edges."""
    return landed.directory_membership(landed.ldif_records(Tables(spark, base_dir).landed_files))


def directory_effective_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts of every directory group, those of groups inside it included, from standard exports."""
    files = Tables(spark, base_dir).landed_files
    return d.effective_members(landed.directory_entries(landed.ldif_records(files, padded_lines_end_entries=False)))


def _desired(t: Tables) -> DataFrame:
    return landed.directory_membership(landed.ldif_records(t.landed_files))


def current_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """User groups unnested to one row per group and member; empty groups keep one row."""
    return d.current_memberships(Tables(spark, base_dir).user_groups)


def groups_to_create(spark: SparkSession, base_dir: str,
                     gui_access: int = DEFAULT_GUI_ACCESS) -> DataFrame:
    """Directory groups, empty ones included, that have no monitoring user group yet."""
    t = Tables(spark, base_dir)
    return d.groups_to_create(_desired(t), t.user_groups, gui_access)


def users_to_create(spark: SparkSession, base_dir: str, role_id: int = DEFAULT_ROLE_ID) -> DataFrame:
    """Directory users missing from monitoring, each with all their directory groups."""
    t = Tables(spark, base_dir)
    return d.users_to_create(_desired(t), t.access_users, role_id)


def membership_drift(spark: SparkSession, base_dir: str,
                     holding_group: str = HOLDING_GROUP) -> DataFrame:
    """Existing directory users whose monitoring group set must be replaced by the directory's."""
    t = Tables(spark, base_dir)
    return d.membership_drift(_desired(t), d.current_memberships(t.user_groups), t.access_users,
                              holding_group)


def users_to_disable(spark: SparkSession, base_dir: str,
                     holding_group: str = HOLDING_GROUP) -> DataFrame:
    """Members of groups known to both sides who are in no directory group."""
    t = Tables(spark, base_dir)
    return d.users_to_disable(_desired(t), d.current_memberships(t.user_groups), holding_group)


def _plan_parts(t: Tables, gui_access: int, role_id: int, holding_group: str):
    desired = _desired(t).persist()
    current = d.current_memberships(t.user_groups)
    return (desired, current,
            d.groups_to_create(desired, t.user_groups, gui_access),
            d.users_to_create(desired, t.access_users, role_id),
            d.membership_drift(desired, current, t.access_users, holding_group),
            d.users_to_disable(desired, current, holding_group))


def directory_sync_plan(spark: SparkSession, base_dir: str, run_id: int = 1,
                        gui_access: int = DEFAULT_GUI_ACCESS, role_id: int = DEFAULT_ROLE_ID,
                        holding_group: str = HOLDING_GROUP,
                        audit_path: str | None = None) -> DataFrame:
    """Dry-run change log of one sync run, appended to an audit table keyed by run_id.

    A run that the table holds already keeps its rows, so a retry adds nothing.
    """
    t = Tables(spark, base_dir)
    desired, _, groups, users, drift, disable = _plan_parts(t, gui_access, role_id, holding_group)
    log = d.sync_change_log(groups, users, drift, disable, run_id, holding_group)
    audit_path = audit_path or fresh_path(spark, "directory_sync_audit")
    write_table(log.limit(0), audit_path, partition_by=["run_id"], mode="append")  # makes the folder
    logged = spark.read.schema(log.schema).parquet(audit_path).filter(F.col("run_id") == run_id)
    if logged.isEmpty():
        write_table(log, audit_path, partition_by=["run_id"], mode="append")
    desired.unpersist()
    written = spark.read.schema(log.schema).parquet(audit_path).filter(F.col("run_id") == run_id)
    return written.select(F.col("run_id").cast("bigint").alias("run_id"),
                          *[c for c in log.columns if c != "run_id"])


def directory_sync_apply(spark: SparkSession, base_dir: str,
                         gui_access: int = DEFAULT_GUI_ACCESS, role_id: int = DEFAULT_ROLE_ID,
                         holding_group: str = HOLDING_GROUP,
                         out_dir: str | None = None) -> DataFrame:
    """Apply the sync plan; write the next user groups and users to new paths and return the memberships.

    Planning again on the written tables gives an empty change log.
    """
    t = Tables(spark, base_dir)
    desired, current, groups, users, drift, disable = _plan_parts(t, gui_access, role_id, holding_group)
    result = d.apply_sync(current, t.user_groups, t.access_users, groups, users, drift, disable,
                          holding_group)
    out_dir = out_dir or fresh_path(spark, "directory_sync")
    result = write_and_read(result, f"{out_dir}/memberships")
    moved = reduce(DataFrame.unionByName, [changed.select("username") for changed in (users, drift, disable)])
    next_groups, next_users = d.next_access(result, t.user_groups, t.access_users, users, groups, moved, gui_access)
    write_table(next_groups, table_path(out_dir, "user_groups"))
    write_table(next_users, table_path(out_dir, "access_users"))
    desired.unpersist()
    return result


def dashboard_team_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived dashboard team searches unwrapped to one row per team."""
    return landed.dashboard_team_ingest(Tables(spark, base_dir).landed_files)


def teams_to_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per organization, directory groups mapped in its ldap.toml without a dashboard team."""
    files = Tables(spark, base_dir).landed_files
    return d.teams_to_create(landed.ldap_toml_team_names(files), landed.dashboard_team_ingest(files))


def api_snapshot_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived host lookups to a typed host table and an error table, both written."""
    hosts, errors = landed.api_snapshot_ingest(Tables(spark, base_dir).landed_files)
    out_dir = out_dir or fresh_path(spark, "api_snapshot")
    write_table(errors, f"{out_dir}/errors")
    write_table(hosts, f"{out_dir}/hosts")
    return spark.read.parquet(f"{out_dir}/hosts")


def dashboard_user_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organization roles and team memberships of directory users on the dashboard server."""
    files = Tables(spark, base_dir).landed_files
    return d.dashboard_user_memberships(landed.ldap_toml_group_mappings(files),
                                        landed.directory_membership(landed.ldif_records(files)),
                                        landed.dashboard_team_ingest(files))
