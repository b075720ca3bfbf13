"""Bulk-change jobs: merge a change table (read from a path) into a snapshot.

Each job writes the next snapshot and the rejected change rows to new paths
and returns the changed part; the input snapshot is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import changes as ch
from opslens.operators.topology import host_groups
from opslens.session import fresh_path
from opslens.sources.sinks import write_table
from opslens.sources.tables import Tables, read_table

MEMBERSHIP_CHANGES = ("seq BIGINT, op STRING, kind STRING, container_id STRING, "
                      "member_id STRING, role STRING")
GRANT_SPECS = "seq BIGINT, owner_id BIGINT, kind STRING, spec STRING, level INT, tag_value STRING"


def host_group_edges(hosts: DataFrame) -> DataFrame:
    """Membership edges of host groups: hosts and templates with their groups."""
    kind = F.when(F.col("status") == 3, "hostgroup_template").otherwise("hostgroup_host")
    return (host_groups(hosts).join(hosts.select("hostid", kind.alias("kind")), "hostid")
            .select("kind", F.col("groupid").cast("string").alias("container_id"),
                    F.col("hostid").cast("string").alias("member_id"),
                    F.lit(None).cast("string").alias("role")).distinct())


def user_group_grants(groups: DataFrame) -> DataFrame:
    """Grants of user groups: host-group rights and tag filters."""
    rights = groups.select("usrgrpid", F.explode("hostgroup_rights").alias("r")).select(
        F.col("usrgrpid").alias("owner_id"), F.lit(ch.HOSTGROUP_RIGHT).alias("kind"),
        F.col("r.id").cast("string").alias("target"), F.lit(None).cast("string").alias("value"),
        F.col("r.permission").alias("level"))
    tags = groups.select("usrgrpid", F.explode("tag_filters").alias("t")).select(
        F.col("usrgrpid").alias("owner_id"), F.lit(ch.TAG_FILTER).alias("kind"),
        F.col("t.groupid").cast("string").alias("target"),
        F.concat_ws(":", F.coalesce("t.tag", F.lit("")), F.coalesce("t.value", F.lit(""))).alias("value"),
        F.lit(None).cast("int").alias("level"))
    return rights.unionByName(tags)


def host_onboarding(spark: SparkSession, base_dir: str, requests_path: str,
                    out_dir: str | None = None) -> DataFrame:
    """Onboard the hosts of a request table; write new hosts, rejects and the next snapshot."""
    requests = spark.read.schema(ch.HOST_REQUESTS).parquet(requests_path)
    hosts = Tables(spark, base_dir).hosts
    new_hosts, rejects = ch.host_onboarding(requests, hosts)
    out_dir = out_dir or fresh_path(spark, "host_onboarding")
    write_table(rejects, f"{out_dir}/rejects")
    write_table(new_hosts, f"{out_dir}/new_hosts")
    write_table(hosts.unionByName(spark.read.parquet(f"{out_dir}/new_hosts")), f"{out_dir}/hosts")
    return spark.read.parquet(f"{out_dir}/new_hosts")


def membership_apply(spark: SparkSession, base_dir: str, changes_path: str,
                     out_dir: str | None = None) -> DataFrame:
    """Apply membership changes to the host-group edges of a snapshot."""
    changes = spark.read.schema(MEMBERSHIP_CHANGES).parquet(changes_path)
    edges, rejects = ch.membership_apply(host_group_edges(Tables(spark, base_dir).hosts), changes)
    out_dir = out_dir or fresh_path(spark, "membership_apply")
    write_table(rejects, f"{out_dir}/rejects")
    write_table(edges, f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/edges")


def entity_upsert(spark: SparkSession, base_dir: str, table: str, key: str, changes_path: str,
                  out_dir: str | None = None) -> DataFrame:
    """Upsert a change table (same columns as the snapshot, plus ``seq``) into a snapshot table."""
    snapshot = read_table(spark, base_dir, table)
    changes = spark.read.parquet(changes_path)
    out = ch.entity_upsert(snapshot, changes, key)
    out_dir = out_dir or fresh_path(spark, f"{table}_next")
    write_table(out, out_dir)
    return spark.read.parquet(out_dir)


def grants_replace(spark: SparkSession, base_dir: str, specs_path: str,
                   out_dir: str | None = None) -> DataFrame:
    """Replace user groups' host-group rights and tag filters named by grant specs."""
    specs = spark.read.schema(GRANT_SPECS).parquet(specs_path)
    out = ch.grants_replace(user_group_grants(Tables(spark, base_dir).user_groups), specs)
    out_dir = out_dir or fresh_path(spark, "grants_next")
    write_table(out, out_dir)
    return spark.read.parquet(out_dir)
