"""Administrators' requests merged into snapshots of accounts, maintenances and dashboards.

Requests on one target apply in the order of their ``request_id``.  Each
operator returns the next snapshot in its own layout and the rejected requests
with a reason.  Whether a target exists when a request's turn comes follows
from the last earlier request that made or removed it, so no target's requests
are gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.timefn import wall_to_epoch
from opslens.operators.changes import derived_id

# Front-end access by name.
GUI_ACCESS = {"sysdefault": 0, "internal": 1, "ldap": 2, "notfrontend": 3}
# Maintenance types by name.
MAINTENANCE_TYPES = {"withdata": 0, "nodata": 1}
# Organization roles that a membership request may give.
ORGANIZATION_ROLES = ["Admin", "Editor", "Viewer"]
MAX_NAME = 128
SECONDS = {"d": 86400, "h": 3600, "m": 60}

# One grant: 'kind:principal,permission'.
GRANT = r"(?U)^\s*(?:((?i)user|team)\s*:\s*([0-9]+)|((?i)role)\s*:\s*(Viewer|Editor))\s*,\s*([124])\s*$"


def _given(text: str) -> Column:
    """The text, or null when it is empty."""
    return F.nullif(F.col(text), F.lit(""))


def _id_list(text: str) -> Column:
    """Ids of a comma list without white space; null when nothing is listed, a null element per unreadable id."""
    packed = F.nullif(F.regexp_replace(text, r"(?U)\s", ""), F.lit(""))
    return F.transform(F.split(packed, ","), lambda i: F.when(i.rlike("^[0-9]+$"), i.try_cast("bigint")))


def _unreadable(ids: str) -> Column:
    return F.coalesce(F.exists(ids, lambda i: i.isNull()), F.lit(False))


def _code(text: str, codes: dict[str, int]) -> Column:
    """The code that a name stands for in any case; null for other names."""
    name = F.lower(text)
    return F.coalesce(*[F.when(name == known, F.lit(code)) for known, code in codes.items()])


def _last(value: Column, counts: Column | None = None) -> Column:
    """The value that the latest request gives, among those that give one."""
    given = value.isNotNull() if counts is None else counts
    return F.max_by(value, F.when(given, F.col("request_id")))


def _judged(requests: DataFrame, existing: DataFrame, key: list[str], makes: str) -> DataFrame:
    """Give each request a ``reason`` for its rejection, null where it takes effect.

    ``makes`` is the action that needs a missing target; all others need one
    that exists.  Requests that have a reason already never count.
    """
    sound = requests.where(F.col("reason").isNull()).join(
        existing.select(*key, F.lit(True).alias("existed")).distinct(), key, "left")
    earlier = Window.partitionBy(*key).orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("action") == makes, True).when(F.col("action") == "delete", False)
    exists = F.coalesce(F.last(change, ignorenulls=True).over(earlier), F.col("existed"), F.lit(False))
    judged = sound.withColumn("exists", exists).withColumn("reason", F.when(
        (F.col("action") == makes) & F.col("exists"), "exists already").when(
        (F.col("action") != makes) & ~F.col("exists"), "does not exist"))
    return judged.drop("existed", "exists").unionByName(requests.where(F.col("reason").isNotNull()))


def account_changes(users: DataFrame, groups: DataFrame,
                    requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create users and user groups, update and delete users.

    A created user needs username, roleid and usrgrps, a created group
    username and gui_access.  Empty fields leave a user's values unchanged.
    Returns the next users, the next groups and the rejected requests.
    """
    asked = requests.where(F.col("account").isNotNull()).select("request_id", "account.*")
    asked = asked.select(
        "request_id", "entity", "action", "id", "roleid", _id_list("usrgrps").alias("ids"),
        *[_given(c).alias(c) for c in ["username", "name", "surname"]],
        _code("gui_access", GUI_ACCESS).alias("gui_access"))
    is_user, creates = F.col("entity") == "user", F.col("action") == "create"
    known = (is_user & F.col("action").isin("create", "update", "delete")) | ((F.col("entity") == "usergroup") & creates)
    lacks = F.col("username").isNull() | F.when(
        is_user, F.col("roleid").isNull() | F.col("ids").isNull()).otherwise(F.col("gui_access").isNull())
    asked = asked.withColumn("reason", F.when(~F.coalesce(known, F.lit(False)), "unknown kind of request").when(
        F.col("id").isNull(), "no id").when(is_user & _unreadable("ids"), "unreadable group ids").when(
        creates & lacks, "missing or unreadable fields"))
    existing = users.select(F.lit("user").alias("entity"), F.col("userid").alias("id")).unionByName(
        groups.select(F.lit("usergroup").alias("entity"), F.col("usrgrpid").alias("id")))
    judged = _judged(asked, existing, ["entity", "id"], makes="create")
    rejected = judged.where(F.col("reason").isNotNull()).select("request_id", "entity", "action", "id", "reason")
    valid = judged.where(F.col("reason").isNull())

    # Only what follows a user's last creation or removal still shows.
    reset = F.max(F.when(F.col("action") != "update", F.col("request_id"))).over(Window.partitionBy("id"))
    fresh = valid.where(is_user).withColumn("reset", reset).where(
        F.col("reset").isNull() | (F.col("request_id") >= F.col("reset")))
    wanted = fresh.groupBy(F.col("id").alias("userid")).agg(
        F.bool_or(F.col("action") == "delete").alias("deleted"), F.bool_or(creates).alias("created"),
        *[_last(F.col(c)).alias(f"new_{c}") for c in ["username", "name", "surname", "roleid", "ids"]])
    names = groups.select("usrgrpid", "name").unionByName(valid.where(~is_user).select(
        F.col("id").alias("usrgrpid"), F.col("username").alias("name")))
    listed = wanted.select("userid", F.explode(F.array_distinct("new_ids")).alias("usrgrpid")).join(
        names, "usrgrpid", "left").groupBy("userid").agg(
        F.array_sort(F.collect_list(F.struct("usrgrpid", "name"))).alias("new_usrgrps"))
    merged = users.join(wanted, "userid", "full_outer").join(listed, "userid", "left").where(
        ~F.coalesce("deleted", F.lit(False)))
    made = F.coalesce("created", F.lit(False))
    start = {"surname": F.lit(""), "autologout": F.lit("0"), "medias": F.array().cast(users.schema["medias"].dataType)}
    next_users = merged.select([
        F.col(c) if c == "userid" else F.coalesce(
            F.col(f"new_{c}") if f"new_{c}" in merged.columns else F.lit(None),
            F.when(made, start.get(c, F.lit(None))).otherwise(F.col(c))).alias(c) for c in users.columns])

    empty = lambda c: F.array().cast(groups.schema[c].dataType).alias(c)
    new_groups = valid.where(~is_user).select(
        F.col("id").alias("usrgrpid"), F.col("username").alias("name"), "gui_access",
        F.lit(0).alias("users_status"), F.lit(0).alias("debug_mode"),
        empty("users"), empty("hostgroup_rights"), empty("tag_filters"))
    moved = next_users.join(wanted, "userid", "left_semi").select(
        F.explode("usrgrps.usrgrpid").alias("usrgrpid"), F.struct("userid", "username").alias("user"))
    stay = groups.select("usrgrpid", F.explode("users").alias("user")).withColumn("userid", F.col("user.userid")).join(
        wanted, "userid", "left_anti").select("usrgrpid", "user")
    members = stay.unionByName(moved).groupBy("usrgrpid").agg(F.array_sort(F.collect_set("user")).alias("members"))
    next_groups = groups.unionByName(new_groups).join(members, "usrgrpid", "left").withColumn(
        "users", F.coalesce("members", F.array().cast(groups.schema["users"].dataType))).select(groups.columns)
    return next_users, next_groups, rejected


def account_rows(users: DataFrame, groups: DataFrame) -> DataFrame:
    """Users with their sorted group ids, and user groups with their front-end access."""
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    return users.select(
        F.lit("user").alias("entity"), F.col("userid").alias("id"), "username", "name", "surname", "roleid",
        F.array_sort(F.array_distinct("usrgrps.usrgrpid")).alias("groups"), none("int", "gui_access"),
    ).unionByName(groups.select(
        F.lit("usergroup").alias("entity"), F.col("usrgrpid").alias("id"), F.col("name").alias("username"),
        none("string", "name"), none("string", "surname"), none("bigint", "roleid"),
        none("array<bigint>", "groups"), "gui_access"))


def _period_seconds(text: str) -> Column:
    """Seconds of parts such as ``2d``, ``6h`` and ``30m`` between semicolons; other parts count an hour."""
    def seconds(part: Column) -> Column:
        part = F.lower(F.regexp_replace(part, r"(?U)^\s+|\s+$", ""))
        number = F.regexp_extract(part, "^([0-9]+)[dhm]$", 1).try_cast("bigint")
        unit = F.coalesce(*[F.when(part.endswith(u), F.lit(s)) for u, s in SECONDS.items()])
        return F.coalesce(number * unit, F.lit(3600).cast("bigint"))
    return F.aggregate(F.transform(F.split(text, ";"), seconds), F.lit(0).cast("bigint"), lambda a, b: a + b)


def maintenance_changes(maintenances: DataFrame, requests: DataFrame, tz: str) -> tuple[DataFrame, DataFrame]:
    """Rename, retarget and extend maintenances, and replace or add periods.

    Empty fields leave values unchanged.  A start and a period together make
    one period, which replaces all others unless ``keep_periods`` is true.
    Returns the next snapshot and the rejected requests.
    """
    asked = requests.where(F.col("maintenance").isNotNull()).select("request_id", "maintenance.*")
    trimmed = lambda c: F.nullif(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))
    date = r"^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)$"
    wall = F.when(F.col("start_date").rlike(date),
                  F.regexp_replace("start_date", date, "$3-$2-$1 $4").try_cast("timestamp_ntz"))
    asked = asked.withColumn("start_date", trimmed("start_date")).withColumn("period", trimmed("period")).select(
        "request_id", "maintenanceid", "active_since", "active_till", "keep_periods",
        F.substring(_given("name"), 1, MAX_NAME).alias("name"), _given("maintenance_type").alias("type_name"),
        _code("maintenance_type", MAINTENANCE_TYPES).alias("maintenance_type"),
        _id_list("hostids").alias("hostids"), _id_list("groupids").alias("groupids"),
        F.col("start_date").alias("start_text"), wall_to_epoch(wall, tz).alias("start_date"),
        _period_seconds("period").alias("period"))
    known = maintenances.select("maintenanceid", F.lit(True).alias("known")).distinct()
    asked = asked.join(known, "maintenanceid", "left").withColumn("reason", F.when(
        F.col("known").isNull(), "unknown maintenance").when(
        F.col("type_name").isNotNull() & F.col("maintenance_type").isNull(), "unreadable type").when(
        _unreadable("hostids") | _unreadable("groupids"), "unreadable ids").when(
        F.col("start_text").isNotNull() & F.col("start_date").isNull(), "unreadable start"))
    rejected = asked.where(F.col("reason").isNotNull()).select("request_id", "maintenanceid", "reason")
    valid = asked.where(F.col("reason").isNull())

    fields = ["name", "maintenance_type", "active_since", "active_till", "hostids", "groupids"]
    latest = valid.groupBy("maintenanceid").agg(*[_last(F.col(c)).alias(f"new_{c}") for c in fields])
    periods = valid.where(F.col("start_date").isNotNull() & F.col("period").isNotNull())
    replaces = F.when(~F.coalesce("keep_periods", F.lit(False)), F.col("request_id"))
    periods = periods.withColumn("replaced", F.max(replaces).over(Window.partitionBy("maintenanceid"))).where(
        F.col("replaced").isNull() | (F.col("request_id") >= F.col("replaced")))
    new = {"timeperiodid": derived_id(F.lit("period"), F.col("maintenanceid"), F.col("request_id")),
           "start_date": F.col("start_date"), "period": F.col("period"), "every": F.lit(1)}
    shape = maintenances.schema["timeperiods"].dataType.elementType
    made = F.struct(*[new.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in shape])
    added = periods.groupBy("maintenanceid").agg(
        F.max("replaced").isNotNull().alias("replace"), F.collect_list(made).alias("added"))
    none = F.array().cast(maintenances.schema["timeperiods"].dataType)
    merged = maintenances.join(latest, "maintenanceid", "left").join(added, "maintenanceid", "left")
    kept = F.when(F.coalesce("replace", F.lit(False)), none).otherwise(F.col("timeperiods"))
    value = {c: F.coalesce(f"new_{c}", c) for c in fields} | {
        "timeperiods": F.concat(kept, F.coalesce("added", none))}
    return merged.select([value.get(c, F.col(c)).alias(c) for c in maintenances.columns]), rejected


def maintenance_rows(maintenances: DataFrame) -> DataFrame:
    """Maintenances with sorted distinct targets and sorted periods."""
    return maintenances.select(
        "maintenanceid", "name", "maintenance_type", "active_since", "active_till",
        *[F.array_sort(F.array_distinct(c)).alias(c) for c in ["hostids", "groupids"]],
        F.array_sort(F.transform("timeperiods", lambda p: F.struct(
            p["start_date"].alias("start_date"), p["period"].alias("period"),
            p["timeperiod_type"].alias("timeperiod_type")))).alias("periods"))


def dashboard_memberships(users: DataFrame) -> DataFrame:
    """``(target, target_id, user_id, role)`` of all users; a repeated organization counts as last listed."""
    orgs = users.select("user_id", F.posexplode("orgs").alias("at", "org")).where("org.org_id IS NOT NULL").groupBy(
        F.lit("organization").alias("target"), F.col("org.org_id").alias("target_id"), "user_id").agg(
        F.max_by("org.role", "at").alias("role"))
    return orgs.unionByName(users.select("user_id", F.explode("teams.team_id").alias("target_id")).where(
        "target_id IS NOT NULL").distinct().select(
        F.lit("team").alias("target"), "target_id", "user_id", F.lit(None).cast("string").alias("role")))


def membership_changes(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resulting team and organization memberships, and the rejected requests.

    Organizations take new members by login or mail, everything else goes by
    user id.  Case matters in logins and mails only.
    """
    asked = requests.where(F.col("membership").isNotNull()).select("request_id", "membership.*").withColumns(
        {"target": F.lower("target"), "action": F.lower("action")})
    accounts = users.select("user_id", F.explode(F.array_distinct(F.array("login", "email"))).alias("account")).where(
        F.col("account").isNotNull()).groupBy("account").agg(
        F.min("user_id").alias("named"), (F.min("user_id") != F.max("user_id")).alias("shared"))
    ids = users.select("user_id", F.lit(True).alias("known")).distinct()
    by_account = (F.col("target") == "organization") & (F.col("action") == "add")
    role = F.coalesce(*[F.when(F.lower("role") == r.lower(), F.lit(r)) for r in ORGANIZATION_ROLES])
    asked = asked.join(accounts, "account", "left").withColumn(
        "user_id", F.when(by_account, F.col("named")).otherwise(F.col("user_id"))).join(ids, "user_id", "left")
    gives_role = (F.col("target") == "organization") & F.col("action").isin("add", "update")
    possible = F.col("target_id").isNotNull() & (
        gives_role | (F.col("action") == "delete") | (F.col("action") == "add")) & F.col("target").isin(
        "organization", "team")
    asked = asked.withColumn("role", F.when(gives_role, role)).withColumn("reason", F.when(
        ~F.coalesce(possible, F.lit(False)), "unknown kind of request").when(
        by_account & F.col("shared"), "account of several users").when(
        F.col("known").isNull(), "unknown user").when(gives_role & F.col("role").isNull(), "unknown role"))
    key = ["target", "target_id", "user_id"]
    before = dashboard_memberships(users)
    judged = _judged(asked.select("request_id", "action", "account", *key, "role", "reason"), before, key, makes="add")
    final = judged.where(F.col("reason").isNull()).groupBy(*key).agg(
        F.max_by("action", "request_id").alias("last"), _last(F.col("role")).alias("new_role"))
    after = before.join(final, key, "full_outer").where(F.coalesce(F.col("last") != "delete", F.lit(True))).select(
        *key, F.coalesce("new_role", "role").alias("role"))
    return after, judged.where(F.col("reason").isNotNull())


def users_with_memberships(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """The users with these memberships in place of their own; names are those that other members' entries show."""
    orgs = users.select(F.inline("orgs")).groupBy(F.col("org_id").alias("target_id")).agg(F.min("name").alias("title"))
    teams = users.select(F.inline("teams")).groupBy(F.col("team_id").alias("target_id")).agg(
        F.min(F.struct("org_id", "name")).alias("team"))
    in_orgs = memberships.where("target = 'organization'").join(orgs, "target_id", "left").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("target_id").alias("org_id"), F.col("title").alias("name"), "role"))).alias("new_orgs"))
    in_teams = memberships.where("target = 'team'").join(teams, "target_id", "left").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("target_id").alias("team_id"), F.col("team.org_id").alias("org_id"),
            F.col("team.name").alias("name")))).alias("new_teams"))
    merged = users.join(in_orgs, "user_id", "left").join(in_teams, "user_id", "left")
    filled = {c: F.coalesce(f"new_{c}", F.array().cast(users.schema[c].dataType)) for c in ["orgs", "teams"]}
    return merged.withColumns(filled).select(users.columns)


def dashboard_grant_changes(dashboards: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace all grants of each dashboard that a valid request names; the latest request counts.

    Returns the next dashboards and the rejected requests.
    """
    part = lambda entry, group: F.nullif(F.regexp_extract(entry, GRANT, group), F.lit(""))
    parsed = F.transform("access", lambda entry: F.when(entry.rlike(GRANT), F.struct(
        F.lower(F.coalesce(part(entry, 1), part(entry, 3))).alias("kind"),
        F.coalesce(part(entry, 2), part(entry, 4)).alias("principal"),
        part(entry, 5).cast("int").alias("permission"))))
    known = dashboards.select("dashboard_id", F.lit(True).alias("known")).distinct()
    asked = requests.where(F.col("grants").isNotNull()).select("request_id", "grants.*").join(
        known, "dashboard_id", "left").withColumn("parsed", parsed).withColumn("reason", F.when(
            F.col("known").isNull(), "unknown dashboard").when(F.col("access").isNull(), "no list of grants").when(
            F.exists("parsed", lambda g: g.isNull()), "unreadable grant"))
    latest = asked.where(F.col("reason").isNull()).groupBy("dashboard_id").agg(
        F.max_by("parsed", "request_id").alias("new"))
    kept = F.filter("grants", lambda g: g["kind"].isNotNull())
    after = dashboards.join(latest, "dashboard_id", "left").withColumn(
        "grants", F.coalesce(F.array_distinct("new"), kept)).select(dashboards.columns)
    return after, asked.where(F.col("reason").isNotNull()).select("request_id", "dashboard_id", "access", "reason")
