"""Bulk changes merged into snapshot tables.

Each operator takes a snapshot and a change table and returns the next
snapshot (plus rejected change rows) instead of calling a server once per
object.  Change tables carry a ``seq`` column: when several changes touch the
same key (and field), the one with the highest ``seq`` wins.  New ids are
derived from natural keys, so applying the same changes twice gives the same
snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.codes import INTERFACE_DEFAULT_PORTS

_ID_MASK = 0x3FFFFFFFFFFFFFFF
_NEW_ID_BIT = 0x4000000000000000

# A dotted-quad IPv4 address with every octet in 0..255.
IPV4 = r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$"

# Onboarding request table: one row per new host; lists are comma separated,
# tags are ``tag:value`` and macros ``name;value;description``.
HOST_REQUESTS = (
    "seq BIGINT, host STRING, ip STRING, dns STRING, proxy_hostid BIGINT, "
    "inventory_mode STRING, description STRING, groupids STRING, templateids STRING, "
    "tags STRING, macros STRING, use_agent BOOLEAN, use_ip_agent BOOLEAN, "
    "use_snmpv2 BOOLEAN, use_snmpv3 BOOLEAN, use_ip_snmp BOOLEAN, use_ipmi BOOLEAN, "
    "use_ip_ipmi BOOLEAN, snmp_community STRING"
)

# Inventory modes by name.
INVENTORY_MODES = {"Manual": 0, "Auto": 1}


def derived_id(*cols: Column) -> Column:
    """A positive id derived from a natural key, in a range sequential ids never reach."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(_ID_MASK)).bitwiseOR(F.lit(_NEW_ID_BIT))


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _list(c: str) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.trim(x)),
                    lambda x: x != "")


def _with_names(requests: DataFrame, ids: str, id_name: str, names: DataFrame) -> DataFrame:
    """Add ``named_<id_name>``: the ids of a comma list, sorted, each with its name; null for unknown ids."""
    known = names.toDF(id_name, "name").groupBy(id_name).agg(F.min("name").alias("name"))
    listed = requests.select("lname", F.explode(F.array_distinct(F.transform(
        _list(ids), lambda i: i.try_cast("bigint")))).alias(id_name)).join(known, id_name, "left")
    named = listed.groupBy("lname").agg(F.array_sort(F.collect_list(F.struct(id_name, "name"))).alias("named"))
    empty = F.array().cast(f"array<struct<{id_name}:bigint,name:string>>")
    return requests.join(named, "lname", "left").withColumn(
        f"named_{id_name}", F.coalesce("named", empty)).drop("named")


def host_onboarding(requests: DataFrame, hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand onboarding requests into new host rows in the ``hosts`` layout.

    Interfaces: agent (port 10050), SNMP (161) and IPMI (623) as requested;
    with no interface flag the agent interface is the default.  Rejected:
    an address that is not a dotted quad, SNMP v2 together with v3, no
    group, a name that already exists (ignoring case) or repeats in the batch,
    and group or template ids that no host has or that aren't templates.
    Returns ``(new_hosts, rejects)``.
    """
    r = requests.withColumn("lname", F.lower(F.trim("host")))
    taken = hosts.select(F.lower(F.trim("host")).alias("lname")).distinct().withColumn("taken", F.lit(True))
    repeats = r.groupBy("lname").agg(F.count(F.lit(1)).alias("n"))
    r = r.join(taken, "lname", "left").join(repeats, "lname", "left")
    reason = (F.when(F.coalesce(F.trim("host"), F.lit("")) == "", F.lit("missing host name"))
              .when(~F.coalesce(F.col("ip").rlike(IPV4), F.lit(False)), F.lit("ip is not a dotted quad"))
              .when(_flag("use_snmpv2") & _flag("use_snmpv3"), F.lit("SNMPv2 and SNMPv3 together"))
              .when(F.size(_list("groupids")) == 0, F.lit("no host group"))
              .when(F.coalesce("taken", F.lit(False)), F.lit("host name exists"))
              .when(F.col("n") > 1, F.lit("host name repeated in batch")))
    r = r.withColumn("reason", reason)
    groups = hosts.select(F.explode("groups").alias("g")).select("g.groupid", "g.name")
    templates = hosts.filter(F.col("status") == 3).select("hostid", "name")
    ok = r.filter(F.col("reason").isNull())
    ok = _with_names(_with_names(ok, "groupids", "groupid", groups), "templateids", "templateid", templates)
    unknown = lambda named: F.exists(named, lambda x: x["name"].isNull())
    ok = ok.withColumn("reason", F.when(unknown("named_groupid"), F.lit("unknown host group"))
                       .when(unknown("named_templateid"), F.lit("unknown template")))
    rejects = (r.filter(F.col("reason").isNotNull()).select("seq", "host", "reason")
               .unionByName(ok.filter(F.col("reason").isNotNull()).select("seq", "host", "reason")))
    ok = ok.filter(F.col("reason").isNull())

    hostid = derived_id(F.lit("host"), F.col("lname"))
    no_iface = ~(_flag("use_agent") | _flag("use_snmpv2") | _flag("use_snmpv3") | _flag("use_ipmi"))

    def iface(kind: int, wanted: Column, use_ip: str) -> Column:
        return F.when(wanted, F.struct(
            derived_id(F.lit("interface"), F.col("lname"), F.lit(kind)).alias("interfaceid"),
            F.lit(1).alias("main"), F.lit(kind).alias("type"),
            F.when(_flag(use_ip), 1).otherwise(0).alias("useip"),
            F.col("ip").alias("ip"), F.coalesce("dns", F.lit("")).alias("dns"),
            F.lit(INTERFACE_DEFAULT_PORTS[kind]).alias("port"),
            F.lit(0).alias("available"), F.lit("").alias("error")))

    interfaces = F.filter(F.array(
        iface(1, _flag("use_agent") | no_iface, "use_ip_agent"),
        iface(2, _flag("use_snmpv2") | _flag("use_snmpv3"), "use_ip_snmp"),
        iface(3, _flag("use_ipmi"), "use_ip_ipmi")), lambda i: i.isNotNull())
    tags = F.transform(_list("tags"), lambda t: F.struct(
        F.split(t, ":", 2)[0].alias("tag"), F.coalesce(F.get(F.split(t, ":", 2), 1), F.lit("")).alias("value")))
    macros = F.transform(_list("macros"), lambda m: F.struct(
        F.split(m, ";")[0].alias("macro"), F.coalesce(F.get(F.split(m, ";"), 1), F.lit("")).alias("value"),
        F.coalesce(F.get(F.split(m, ";"), 2), F.lit("")).alias("description")))
    inv_mode = None
    for mode_name, code in INVENTORY_MODES.items():
        cond = F.col("inventory_mode") == mode_name
        inv_mode = F.when(cond, code) if inv_mode is None else inv_mode.when(cond, code)
    new_hosts = ok.select(
        hostid.alias("hostid"), F.trim("host").alias("host"), F.trim("host").alias("name"),
        F.lit(0).alias("status"), F.lit(0).alias("maintenance_status"),
        F.lit(None).cast("bigint").alias("maintenanceid"), F.lit(0).alias("maintenance_type"),
        "proxy_hostid", "description",
        F.col("named_groupid").alias("groups"),
        interfaces.alias("interfaces"), tags.alias("tags"), macros.alias("macros"),
        F.col("named_templateid").alias("parent_templates"),
        F.when(inv_mode.isNotNull(), F.struct(
            inv_mode.alias("inventory_mode"), F.lit(None).cast("string").alias("os"),
            F.lit(None).cast("string").alias("location"),
            F.lit(None).cast("string").alias("serialno_a"))).alias("inventory"))
    return new_hosts, rejects


def onboarding_outcomes(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """What became of every onboarding request: ``(seq, host, created, reason, new_host)``.

    ``new_host`` is the complete new host row, null for refused requests, which have
    a reason instead.
    """
    new_hosts, rejects = host_onboarding(requests, hosts)
    refused = rejects.select("seq", "host", F.lit(False).alias("created"), "reason",
                             F.lit(None).cast(new_hosts.schema).alias("new_host"))
    accepted = requests.select("seq", F.trim("host").alias("host")).join(
        rejects.select("seq"), "seq", "left_anti").join(
        new_hosts.select("host", F.struct(*new_hosts.columns).alias("new_host")), "host")
    return refused.unionByName(accepted.select(
        "seq", "host", F.lit(True).alias("created"), F.lit(None).cast("string").alias("reason"), "new_host"))


def membership_apply(edges: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add, remove and role changes to membership edges.

    ``edges``: ``(kind, container_id, member_id, role)`` - host groups with
    hosts or templates, teams with members, organizations with users.
    ``changes``: ``(seq, op, kind, container_id, member_id, role)`` with
    ``op`` in add, remove, set_role.  The last change per edge wins; a role
    change of an edge that does not exist is rejected.
    """
    key = ["kind", "container_id", "member_id"]
    last = changes.groupBy(*key).agg(F.max_by(F.struct("seq", "op", "role"), "seq").alias("c"))
    merged = edges.withColumn("present", F.lit(True)).join(last, key, "full_outer")
    op = F.col("c.op")
    bad = merged.filter((op == "set_role") & F.col("present").isNull()).select(
        *key, F.col("c.seq").alias("seq"), F.lit("role change of a missing edge").alias("reason"))
    keep = merged.filter(
        (F.col("present") & (op.isNull() | op.isin("add", "set_role")))
        | (F.col("present").isNull() & (op == "add")))
    role = F.when(op.isin("add", "set_role") & F.col("c.role").isNotNull(), F.col("c.role")) \
        .otherwise(F.col("role"))
    return keep.select(*key, role.alias("role")), bad


def entity_upsert(snapshot: DataFrame, changes: DataFrame, key: str,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Insert new entities and apply partial updates field by field.

    For each key and field the latest change (by ``seq``) that supplies a
    value wins; null or empty text leaves the field unchanged, and a supplied
    array replaces the old one.  Keys missing from the snapshot are inserted
    with ``defaults`` for the fields no change supplies; without one, arrays are
    empty and other fields null.
    """
    defaults = defaults or {}
    fields = [c for c in snapshot.columns if c != key and c in changes.columns]
    dtypes = dict(snapshot.dtypes)

    def supplied(c: str) -> Column:
        if dtypes[c] == "string":
            return F.col(c).isNotNull() & (F.col(c) != "")
        return F.col(c).isNotNull()

    latest = changes.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(supplied(c), F.col("seq"))).alias(f"new_{c}") for c in fields])
    merged = snapshot.withColumn("_old", F.lit(True)).join(latest, key, "full_outer")
    def start(c: str) -> Column:
        if c not in defaults and dtypes[c].startswith("array"):
            return F.array().cast(dtypes[c])
        return F.lit(defaults.get(c)).cast(dtypes[c])

    cols = []
    for c in snapshot.columns:
        kept = F.when(F.col("_old").isNull(), start(c)).otherwise(F.col(c))
        cols.append(F.col(key) if c == key else
                    F.coalesce(f"new_{c}", kept).alias(c) if c in fields else kept.alias(c))
    return merged.select(*cols)


def entity_delete(snapshot: DataFrame, key: str, ids: DataFrame,
                  children: dict[str, tuple[DataFrame, str]] | None = None
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove entities whose ``key`` is in ``ids`` (a one-column table of ids) and
    the rows of each child table whose foreign key points at a removed entity.

    ``children`` maps a name to ``(table, foreign_key)``; returns the next
    snapshot and the next child tables by name.  Ids matching nothing remove
    nothing.
    """
    gone = ids.select(F.col(ids.columns[0]).alias(key)).filter(F.col(key).isNotNull()).distinct()
    remaining = snapshot.join(gone, key, "left_anti").select(*snapshot.columns)
    next_children = {}
    for name, (child, fk) in (children or {}).items():
        next_children[name] = (child.join(gone.withColumnRenamed(key, fk), fk, "left_anti")
                               .select(*child.columns))
    return remaining, next_children


# Grant specification kinds.
HOSTGROUP_RIGHT, TAG_FILTER, DASHBOARD_GRANT = "hostgroup_right", "tag_filter", "dashboard"


def expand_grant_specs(specs: DataFrame) -> DataFrame:
    """Expand grant specifications into ``(owner_id, kind, target, value, level)`` rows.

    ``spec`` forms: host-group rights ``level:group,...`` or a group list with
    ``level`` set; tag filters ``tag:value:group,...`` or a group list with
    ``tag_value`` set (``tag:value``, an empty tag meaning all tags);
    dashboard grants ``principal_kind:principal,level``.  Only the latest spec
    per (owner, kind) counts.
    """
    last = (specs.groupBy("owner_id", "kind")
            .agg(F.max_by(F.struct("spec", "level", "tag_value"), "seq").alias("s"))
            .select("owner_id", "kind", "s.*"))
    parts = last.select("*", F.explode(F.filter(F.transform(F.split("spec", ","), lambda x: F.trim(x)),
                                                lambda x: x != "")).alias("part"))
    pieces = F.split("part", ":")
    right = parts.filter(F.col("kind") == HOSTGROUP_RIGHT).select(
        "owner_id", "kind",
        F.when(F.size(pieces) >= 2, F.get(pieces, 1)).otherwise(F.col("part")).alias("target"),
        F.lit(None).cast("string").alias("value"),
        F.when(F.size(pieces) >= 2, F.get(pieces, 0).try_cast("int")).otherwise(F.col("level"))
        .alias("level"))
    tv = F.split(F.coalesce("tag_value", F.lit("")), ":", 2)
    tag = parts.filter(F.col("kind") == TAG_FILTER).select(
        "owner_id", "kind",
        F.when(F.size(pieces) >= 3, F.get(pieces, 2)).otherwise(F.col("part")).alias("target"),
        F.when(F.size(pieces) >= 3, F.concat_ws(":", F.get(pieces, 0), F.get(pieces, 1)))
        .otherwise(F.concat_ws(":", F.get(tv, 0), F.coalesce(F.get(tv, 1), F.lit("")))).alias("value"),
        F.lit(None).cast("int").alias("level"))
    dash = last.filter(F.col("kind") == DASHBOARD_GRANT).select(
        "owner_id", "kind", F.trim(F.split("spec", ",")[0]).alias("target"),
        F.lit(None).cast("string").alias("value"),
        F.get(F.split("spec", ","), 1).try_cast("int").alias("level"))
    return right.unionByName(tag).unionByName(dash)


def grants_replace(grants: DataFrame, specs: DataFrame) -> DataFrame:
    """Replace each (owner, kind) grant set named by a spec with the spec's expansion."""
    expanded = expand_grant_specs(specs)
    replaced = specs.select("owner_id", "kind").distinct()
    kept = grants.join(replaced, ["owner_id", "kind"], "left_anti")
    return kept.unionByName(expanded.filter(F.col("target").isNotNull()))
