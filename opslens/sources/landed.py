"""Parsers for landed files: directory dumps, dashboard configs and archived API responses.

Landed files arrive as rows ``(file_id, path, modified_at, content)``.  Each
parser selects its files by path and turns the content into rows with
built-in expressions (regex extraction, ``from_json`` with a declared
schema); nothing is parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.text import is_json_document

# Schema of an archived dashboard team search response.
TEAM_SEARCH_RESPONSE = (
    "totalCount BIGINT, page BIGINT, perPage BIGINT, "
    "teams ARRAY<STRUCT<id: BIGINT, orgId: BIGINT, name: STRING, email: STRING, "
    "avatarUrl: STRING, memberCount: INT, permission: INT>>"
)


def files_where(files: DataFrame, prefix: str | None = None, suffix: str | None = None,
                pattern: str | None = None) -> DataFrame:
    cond = F.lit(True)
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    if suffix:
        cond = cond & F.col("path").endswith(suffix)
    if pattern:
        cond = cond & F.col("path").rlike(pattern)
    return files.filter(cond)


# ---------------------------------------------------------------------------
# Directory dumps (LDIF)
# ---------------------------------------------------------------------------

LDIF_ENTRY = "array<struct<name: string, value: string>>"


def ldif_entry(text: Column) -> Column:
    """The attributes of one LDIF entry in order, names lower-cased: an array of ``(name, value)``.

    A line that starts with a space continues the line before.  ``name: value``
    is plain, ``name:: value`` base64 of UTF-8, as dumps write names that aren't
    ASCII.  Comments and unreadable lines are left out.
    """
    unfolded = F.regexp_replace(F.regexp_replace(text, "\r\n?", "\n"), "\n ", "")

    def attribute(line: Column) -> Column:
        name = F.regexp_extract(line, r"(?s)^([^#:][^:]*):", 1)
        value = F.regexp_replace(F.regexp_extract(line, r"(?s)^[^:]+::?(.*)$", 1), r"^\s+|\s+$", "")
        decoded = F.regexp_replace(F.try_validate_utf8(F.try_to_binary(value, F.lit("base64")).cast("string")), r"^\s+|\s+$", "")
        return F.struct(F.lower(F.trim(name)).alias("name"),
                        F.when(line.rlike(r"^[^:]+::"), decoded).otherwise(value).alias("value"))

    return F.filter(F.transform(F.split(unfolded, "\n"), attribute),
                    lambda x: (x["name"] != "") & x["value"].isNotNull())


def ldif_records(files: DataFrame, padded_lines_end_entries: bool = True) -> DataFrame:
    """One row per LDIF entry of the ``.ldif`` landed files: ``(file_id, record)``.

    Lines of white space end an entry as empty lines do; strictly, one that starts
    with a space only continues the line before (``padded_lines_end_entries=False``).
    """
    gap = r"\r?\n[ \t]*\r?\n" if padded_lines_end_entries else r"\r?\n(\r?\n(?! ))+"
    dumps = files_where(files, suffix=".ldif")
    entries = dumps.select("file_id", F.explode(F.split("content", gap)).alias("entry"))
    return entries.filter(F.trim("entry") != "").select("file_id", ldif_entry(F.col("entry")).alias("record"))


def read_ldif_dumps(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """LDIF entries straight from dump files on storage, split across tasks by entry.

    Reading with a blank-line record separator lets a dump of any size be
    spread over many tasks instead of landing in one string cell.  Dumps from
    Windows servers need ``line_end="\\r\\n"``.
    """
    return (spark.read.option("lineSep", 2 * line_end).text(path).filter(F.trim("value") != "")
            .select(F.lit(None).cast("bigint").alias("file_id"), ldif_entry(F.col("value")).alias("record")))


def _attrs(record: Column, name: str) -> Column:
    """The values of one attribute that aren't empty."""
    return F.transform(F.filter(record, lambda x: (x["name"] == name.lower()) & (x["value"] != "")), lambda x: x["value"])


def _attr(record: Column, name: str) -> Column:
    return F.coalesce(F.get(F.transform(F.filter(record, lambda x: x["name"] == name.lower()), lambda x: x["value"]), 0),
                      F.lit(""))


def directory_membership(records: DataFrame) -> DataFrame:
    """Direct ``(group, user)`` memberships from LDIF entries.

    Group entries carry ``objectClass: group``; the group name is the first
    CN of the entry's DN, case kept.  A user entry belongs to a group when one
    of its ``memberOf`` values equals the group's DN ignoring case; the user
    is its ``sAMAccountName`` without white space.  A group with no member
    keeps one row with a null user; members of groups with no entry and
    nested groups are ignored.
    """
    rec = F.col("record")
    parsed = records.select(
        _attr(rec, "dn").alias("dn"),
        F.exists(_attrs(rec, "objectClass"), lambda c: F.lower(c) == "group").alias("is_group"),
        _attr(rec, "sAMAccountName").alias("account"),
        _attrs(rec, "memberOf").alias("member_of"))
    groups = (parsed.filter("is_group").select(
        F.lower("dn").alias("ldn"),
        F.regexp_extract("dn", r"(?i)CN=([^,]+)", 1).alias("group"))
        .filter(F.col("group") != "").distinct())
    users = (parsed.filter(~F.col("is_group") & (F.col("account") != ""))
             .select(F.regexp_replace("account", r"(?U)\s", "").alias("user"),
                     F.explode("member_of").alias("member_of"))
             .select("user", F.lower("member_of").alias("ldn")))
    edges = groups.join(users, "ldn", "left").select("group", "user")
    with_members = edges.filter(F.col("user").isNotNull()).select("group").distinct()
    empty = edges.filter(F.col("user").isNull()).join(with_members, "group", "left_anti")
    return edges.filter(F.col("user").isNotNull()).unionByName(empty).distinct()


def directory_entries(records: DataFrame) -> DataFrame:
    """Lower-cased facts of LDIF entries: ``dn``, ``is_group``, ``is_user``, ``account`` and ``member_of``."""
    rec, lower = F.col("record"), lambda values: F.transform(values, F.lower)
    classes = lower(_attrs(rec, "objectClass"))
    return records.select(
        F.lower(_attr(rec, "dn")).alias("dn"), F.array_contains(classes, "group").alias("is_group"),
        F.array_contains(classes, "user").alias("is_user"),
        F.lower(F.regexp_replace(_attr(rec, "sAMAccountName"), r"(?U)\s", "")).alias("account"),
        lower(_attrs(rec, "memberOf")).alias("member_of"))


# ---------------------------------------------------------------------------
# Dashboard server: ldap.toml and team search archives
# ---------------------------------------------------------------------------

def ldap_toml_team_names(files: DataFrame) -> DataFrame:
    """``(org_id, team_name)`` from each organization's ``ldap.toml`` group mappings.

    Lines starting with ``group_dn`` and holding no ``*``; the team name is
    the first ``cn=`` value of the quoted DN, up to a comma or quote.
    """
    toml = files_where(files, pattern=r"^/etc/dashboards/org-\d+/ldap\.toml$")
    lines = toml.select(
        F.regexp_extract("path", r"org-(\d+)/", 1).cast("bigint").alias("org_id"),
        F.explode(F.split("content", r"\r?\n")).alias("line"))
    mapped = lines.filter(F.col("line").rlike(r"(?i)^group_dn") & ~F.col("line").contains("*"))
    return mapped.select(
        "org_id", F.regexp_extract("line", r'(?i)cn=([^,"]*)', 1).alias("team_name")
    ).filter(F.col("team_name") != "")


def ldap_toml_group_mappings(files: DataFrame) -> DataFrame:
    """``(org_id, pos, group_dn, group, org_role)`` per ``[[servers.group_mappings]]`` block.

    ``pos`` is the block's order in its file; a ``*`` DN (every directory
    user) is kept with a null ``group``.
    """
    toml = files_where(files, pattern=r"^/etc/dashboards/org-\d+/ldap\.toml$")
    blocks = toml.select(
        F.regexp_extract("path", r"org-(\d+)/", 1).cast("bigint").alias("file_org"),
        F.posexplode(F.split("content", r"\[\[servers\.group_mappings\]\]")).alias("pos", "block"))
    dn = F.regexp_extract("block", r'(?im)^group_dn\s*=\s*"([^"]*)"', 1)
    org = F.regexp_extract("block", r"(?im)^org_id\s*=\s*(\d+)", 1)
    return blocks.select(
        F.coalesce(F.nullif(org, F.lit("")).cast("bigint"), F.col("file_org")).alias("org_id"),
        F.col("pos").cast("int").alias("pos"), dn.alias("group_dn"),
        F.when(dn != "*", F.regexp_extract(dn, r"(?i)cn=([^,]*)", 1)).alias("group"),
        F.regexp_extract("block", r'(?im)^org_role\s*=\s*"([^"]*)"', 1).alias("org_role")
    ).filter(F.col("group_dn") != "")


def directory_accounts(records: DataFrame) -> DataFrame:
    """``(user, display_name)`` of user entries: account name and the DN's first CN."""
    rec = F.col("record")
    users = records.select(
        F.regexp_replace(_attr(rec, "sAMAccountName"), r"(?U)\s", "").alias("user"),
        F.regexp_extract(_attr(rec, "dn"), r"(?i)CN=([^,]+)", 1).alias("display_name"),
        F.exists(_attrs(rec, "objectClass"), lambda c: F.lower(c) == "group").alias("is_group"))
    return users.filter(~F.col("is_group") & (F.col("user") != "")).select(
        "user", "display_name").dropDuplicates(["user"])


def dashboard_team_ingest(files: DataFrame) -> DataFrame:
    """One row per team element of archived team search responses."""
    arch = files_where(files, suffix="teams-search.json")
    parsed = arch.select("file_id", F.from_json("content", TEAM_SEARCH_RESPONSE).alias("r"))
    return parsed.select("file_id", F.explode("r.teams").alias("t")).select(
        "file_id", F.col("t.id").alias("team_id"), F.col("t.orgId").alias("org_id"),
        F.col("t.name").alias("name"), F.col("t.email").alias("email"),
        F.col("t.memberCount").alias("member_count"))


# ---------------------------------------------------------------------------
# Archived API responses
# ---------------------------------------------------------------------------

def archived_results(files: DataFrame, prefix: str, element_schema: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Archived JSON-RPC responses under ``prefix`` to result elements and errors.

    ``element_schema`` declares one element of ``result`` (ids as text).
    Returns ``(file_id, pos, element)`` rows and an error table ``(file_id,
    code, message, data)``: a response with an ``error`` member yields one
    error row and no elements, even if ``result`` is present too, and content
    that is not valid JSON is an error row with a null code.
    """
    schema = (f"jsonrpc STRING, id BIGINT, error STRUCT<code: BIGINT, message: STRING, data: STRING>, "
              f"result ARRAY<STRUCT<{element_schema}>>")
    arch = files_where(files, prefix=prefix)
    parsed = arch.select("file_id", "content", F.from_json("content", schema).alias("r"))
    invalid = ~is_json_document(F.col("content")) | F.col("r").isNull()
    has_error = F.col("r.error").isNotNull()
    errors = parsed.filter(invalid | has_error).select(
        "file_id",
        F.when(has_error, F.col("r.error.code")).alias("code"),
        F.when(has_error, F.col("r.error.message")).otherwise(F.lit("invalid JSON")).alias("message"),
        F.when(has_error, F.col("r.error.data")).alias("data"))
    elements = parsed.filter(~invalid & ~has_error).select(
        "file_id", F.posexplode("r.result").alias("pos", "element"))
    return elements.withColumn("pos", F.col("pos").cast("int")), errors


# One element of an archived host lookup response; ids and codes arrive as text.
HOST_ELEMENT = ("hostid: STRING, host: STRING, status: STRING, "
                "groups: ARRAY<STRUCT<groupid: STRING, name: STRING>>")


def api_snapshot_ingest(files: DataFrame, prefix: str = "/archive/api/host.get/"
                        ) -> tuple[DataFrame, DataFrame]:
    """Archived host lookup responses to a typed host table and an error table.

    Text ids are cast to integers (null when not numeric).
    """
    elements, errors = archived_results(files, prefix, HOST_ELEMENT)
    hosts = elements.select(
        "file_id", "pos",
        F.col("element.hostid").try_cast("bigint").alias("hostid"),
        F.col("element.host").alias("host"),
        F.col("element.status").try_cast("int").alias("status"),
        F.transform("element.groups", lambda g: F.struct(
            g["groupid"].try_cast("bigint").alias("groupid"), g["name"].alias("name")))
        .alias("groups"))
    return hosts, errors
