"""Inventory lookups, profiles, configuration audits and bulk deletes over one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import audits, inventory as inv
from opslens.session import fresh_path
from opslens.sources.sinks import report_csv_sink, write_and_read, write_table
from opslens.sources.tables import Tables


def entity_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every lookup request against hosts, templates, groups, interfaces, maintenances."""
    t = Tables(spark, base_dir)
    return inv.entity_search(t.search_requests, inv.searchable_fields(t.hosts, t.maintenances))


def host_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per host: groups, OS, tags, main agent address, macros, templates, counts."""
    t = Tables(spark, base_dir)
    return inv.host_profiles(t.hosts, t.host_items, t.triggers)


def item_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items on the hosts of the groups each group lookup request finds, with item flags."""
    t = Tables(spark, base_dir)
    return inv.item_search(t.search_requests, t.hosts, t.host_items, t.triggers)


def trigger_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triggers on the hosts of the groups each group lookup request finds, with state flags."""
    t = Tables(spark, base_dir)
    return inv.trigger_search(t.search_requests, t.hosts, t.host_items, t.triggers)


def maintenance_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintenances each maintenance lookup request finds, with period count and targets."""
    t = Tables(spark, base_dir)
    return inv.maintenance_search(t.search_requests, t.maintenances)


def media_type_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per media type: users, media entries, enabled entries and distinct recipients."""
    return inv.media_type_usage(Tables(spark, base_dir).access_users)


def user_access_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access per enabled user group: members, host-group rights by level, tag filters."""
    return inv.user_access_profiles(Tables(spark, base_dir).user_groups)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access per user: role, group names, media types, recipients and enabled media."""
    return inv.user_profiles(Tables(spark, base_dir).access_users)


def role_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per role."""
    return inv.role_profiles(Tables(spark, base_dir).access_users)


def users_without_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with no enabled notification medium."""
    return inv.users_without_media(Tables(spark, base_dir).access_users)


def host_monitoring_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage audit of the host names listed in planned work."""
    t = Tables(spark, base_dir)
    return audits.host_monitoring_status(audits.wanted_hosts(t.work_orders), t.hosts)


def unmonitored_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned-work host names that equal no host name, ignoring case."""
    t = Tables(spark, base_dir)
    return audits.unmonitored_hosts(audits.wanted_hosts(t.work_orders), t.hosts)


def item_trigger_report(spark: SparkSession, base_dir: str,
                        csv_path: str | None = None) -> DataFrame:
    """Export of triggers and items; written as ';' CSV with one folder per owner host."""
    t = Tables(spark, base_dir)
    report = write_and_read(audits.item_trigger_report(t.host_items, t.triggers), fresh_path(spark, "item_trigger_rows"))
    report_csv_sink(report, csv_path or fresh_path(spark, "item_trigger_report"),
                    columns=audits.ITEM_TRIGGER_REPORT_COLUMNS, partition_by=["hostid"])
    return report


def undefined_trigger_macros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macros used in trigger expressions that neither the host nor its templates define."""
    t = Tables(spark, base_dir)
    return audits.undefined_trigger_macros(t.triggers, t.host_items, t.hosts)


def trigger_macro_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigger texts per host with user macros replaced by their values."""
    t = Tables(spark, base_dir)
    return audits.trigger_macro_expansion(t.triggers, t.host_items, t.hosts)


def interface_availability_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and interface type: monitored hosts and those with an unavailable interface."""
    return audits.interface_availability_summary(Tables(spark, base_dir).hosts)


def host_delete_cascade(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete hosts by exact id lookups; write the next hosts, items and triggers snapshots."""
    t = Tables(spark, base_dir)
    deleted, hosts, items, triggers = audits.host_delete_cascade(
        t.search_requests, t.hosts, t.host_items, t.triggers)
    out_dir = out_dir or fresh_path(spark, "after_host_delete")
    write_table(hosts, f"{out_dir}/hosts.parquet")
    write_table(items, f"{out_dir}/host_items.parquet")
    write_table(triggers, f"{out_dir}/triggers.parquet")
    return deleted
