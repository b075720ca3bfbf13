"""Directory reconciliation: directory groups and users against monitoring access.

``desired`` is the directory's ``(group, user)`` membership table (a group
with no member has one row with a null user).  Names are reconciled as
lower-cased sets; where an original spelling is shown, it is the smallest
one by code point.  Every step is a set operation (anti/semi joins,
per-user set comparison) planned from one snapshot; nothing is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.operators.graph import reachable
from opslens.operators.changes import derived_id

HOLDING_GROUP = "Disabled"


def current_memberships(groups: DataFrame) -> DataFrame:
    """``(usrgrpid, grpname, userid, username)``; an empty group keeps one null row."""
    rows = groups.select("usrgrpid", F.col("name").alias("grpname"),
                         F.explode_outer("users").alias("u"))
    return rows.select("usrgrpid", "grpname", F.col("u.userid").alias("userid"),
                       F.col("u.username").alias("username")).dropDuplicates(["usrgrpid", "userid"])


def groups_to_create(desired: DataFrame, groups: DataFrame, gui_access: int) -> DataFrame:
    """Directory groups, empty ones included, with no monitoring group of that name."""
    existing = groups.select(F.lower("name").alias("lgroup")).distinct()
    return (desired.select(F.lower("group").alias("lgroup"), "group")
            .join(existing, "lgroup", "left_anti")
            .groupBy("lgroup").agg(F.min("group").alias("name"))
            .select("name", F.lit(gui_access).cast("int").alias("gui_access")))


def _group_spellings(desired: DataFrame) -> DataFrame:
    return desired.groupBy(F.lower("group").alias("lgroup")).agg(F.min("group").alias("gname"))


def users_to_create(desired: DataFrame, users: DataFrame, role_id: int) -> DataFrame:
    """Directory users missing from monitoring, each with all their directory groups."""
    existing = users.select(F.lower("username").alias("luser")).distinct()
    members = (desired.filter(F.col("user").isNotNull())
               .select(F.lower("user").alias("luser"), "user", F.lower("group").alias("lgroup"))
               .join(existing, "luser", "left_anti"))
    named = members.join(_group_spellings(desired), "lgroup")
    return named.groupBy("luser").agg(
        F.min("user").alias("username"),
        F.array_sort(F.collect_set("gname")).alias("groups")
    ).select("username", "groups", F.lit(role_id).cast("bigint").alias("roleid"))


def membership_drift(desired: DataFrame, current: DataFrame, users: DataFrame,
                     holding_group: str = HOLDING_GROUP) -> DataFrame:
    """Existing directory users whose group set must be replaced by the directory's.

    Step 1: the user is in no managed group and not in the holding group.
    Step 2: otherwise the current set differs from the wanted set either way,
    unmanaged groups included.
    """
    managed = desired.select(F.lower("group").alias("g")).distinct()
    wanted = (desired.filter(F.col("user").isNotNull())
              .select(F.lower("user").alias("luser"), F.lower("group").alias("g")).distinct()
              .join(users.select(F.lower("username").alias("luser"), "userid", "username"), "luser")
              .groupBy("userid").agg(F.first("username").alias("username"),
                                     F.array_sort(F.collect_set("g")).alias("wanted")))
    have = (current.filter(F.col("userid").isNotNull())
            .select("userid", F.lower("grpname").alias("g")).distinct())
    flagged = have.join(managed.withColumn("managed", F.lit(True)), "g", "left")
    cur = flagged.groupBy("userid").agg(
        F.array_sort(F.collect_set("g")).alias("current"),
        F.bool_or(F.coalesce("managed", F.lit(False)) | (F.col("g") == holding_group.lower()))
        .alias("anchored"))
    both = wanted.join(cur, "userid", "left").select(
        "userid", "username", "wanted",
        F.coalesce("current", F.array().cast("array<string>")).alias("current"),
        F.coalesce("anchored", F.lit(False)).alias("anchored"))
    added = F.array_except("wanted", "current")
    removed = F.array_except("current", "wanted")
    step = (F.when(~F.col("anchored"), 1)
            .when((F.size(added) > 0) | (F.size(removed) > 0), 2))
    return both.select("userid", "username", step.alias("step"), "current", "wanted",
                       F.array_sort(added).alias("added"),
                       F.array_sort(removed).alias("removed")).filter(F.col("step").isNotNull())


def users_to_disable(desired: DataFrame, current: DataFrame,
                     holding_group: str = HOLDING_GROUP) -> DataFrame:
    """Members of groups known to both sides who are in no directory group."""
    shared = (desired.select(F.lower("group").alias("g")).distinct()
              .join(current.select(F.lower("grpname").alias("g")).distinct(), "g", "left_semi"))
    directory_users = (desired.filter(F.col("user").isNotNull())
                       .select(F.lower("user").alias("luser")).distinct())
    members = (current.filter(F.col("userid").isNotNull())
               .select(F.lower("grpname").alias("g"), "userid", "username")
               .join(shared, "g", "left_semi")
               .withColumn("luser", F.lower("username"))
               .join(directory_users, "luser", "left_anti"))
    return members.groupBy("userid").agg(F.min("username").alias("username")).select(
        "userid", "username", F.lit(holding_group).alias("new_group"))


def sync_change_log(create_groups: DataFrame, create_users: DataFrame, drift: DataFrame,
                    disable: DataFrame, run_id: int, holding_group: str = HOLDING_GROUP) -> DataFrame:
    """One audit table of CREATE, CHANGE and DISABLE rows for a sync run."""
    run = F.lit(run_id).cast("bigint").alias("run_id")
    null_id = F.lit(None).cast("bigint").alias("id")
    rows = [
        create_groups.select(run, F.lit("CREATE").alias("action"), F.lit("group").alias("stage"),
                             F.col("name").alias("subject"), null_id,
                             F.lit(None).cast("string").alias("detail")),
        create_users.select(run, F.lit("CREATE").alias("action"), F.lit("user").alias("stage"),
                            F.col("username").alias("subject"), null_id,
                            F.array_join(F.array_sort("groups"), ",").alias("detail")),
        drift.select(run, F.lit("CHANGE").alias("action"), F.lit("membership").alias("stage"),
                     F.col("username").alias("subject"), F.col("userid").alias("id"),
                     F.array_join(F.array_sort("wanted"), ",").alias("detail")),
        disable.select(run, F.lit("DISABLE").alias("action"), F.lit("disable").alias("stage"),
                       F.col("username").alias("subject"), F.col("userid").alias("id"),
                       F.lit(holding_group).alias("detail")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def apply_sync(current: DataFrame, groups: DataFrame, users: DataFrame,
               create_groups: DataFrame, create_users: DataFrame, drift: DataFrame,
               disable: DataFrame, holding_group: str = HOLDING_GROUP) -> DataFrame:
    """Resulting ``(group, username)`` memberships after applying a sync plan.

    Drift users get exactly their wanted groups, disabled users only the
    holding group, created users their directory groups; every other
    membership stays.  Names show the existing spelling when one matches
    ignoring case, else the created one.
    """
    keep = (current.filter(F.col("userid").isNotNull())
            .select(F.lower("grpname").alias("lgroup"), F.lower("username").alias("luser")))
    replaced = (drift.select(F.lower("username").alias("luser"))
                .unionByName(disable.select(F.lower("username").alias("luser"))))
    keep = keep.join(replaced, "luser", "left_anti")
    drifted = drift.select(F.lower("username").alias("luser"), F.explode("wanted").alias("lgroup"))
    disabled = disable.select(F.lower("username").alias("luser"),
                              F.lower(F.lit(holding_group)).alias("lgroup"))
    created = create_users.select(F.lower("username").alias("luser"),
                                  F.explode(F.transform("groups", lambda x: F.lower(x))).alias("lgroup"))
    members = (keep.unionByName(drifted).unionByName(disabled).unionByName(created)
               .select(F.lower("lgroup").alias("lgroup"), "luser").distinct())
    group_names = (groups.select(F.lower("name").alias("lgroup"), F.col("name").alias("gname"))
                   .unionByName(create_groups.select(F.lower("name").alias("lgroup"),
                                                     F.col("name").alias("gname")))
                   .groupBy("lgroup").agg(F.min("gname").alias("gname")))
    user_names = (users.select(F.lower("username").alias("luser"), F.col("username").alias("uname"))
                  .unionByName(create_users.select(F.lower("username").alias("luser"),
                                                   F.col("username").alias("uname")))
                  .groupBy("luser").agg(F.min("uname").alias("uname")))
    listed_names = (current.filter(F.col("username").isNotNull())
                    .groupBy(F.lower("username").alias("luser"))
                    .agg(F.min("username").alias("listed")))
    return (members.join(group_names, "lgroup", "left").join(user_names, "luser", "left")
            .join(listed_names, "luser", "left")
            .select(F.coalesce("gname", "lgroup").alias("group"),
                    F.coalesce("uname", "listed", "luser").alias("username")).distinct())


def teams_to_create(mapped: DataFrame, teams: DataFrame) -> DataFrame:
    """Per organization, mapped directory groups with no dashboard team of that name."""
    existing = teams.select("org_id", F.lower("name").alias("lname")).distinct()
    return (mapped.withColumn("lname", F.lower("team_name"))
            .join(existing, ["org_id", "lname"], "left_anti")
            .groupBy("org_id", "lname").agg(F.min("team_name").alias("team_name"))
            .select("org_id", "team_name"))


def next_access(memberships: DataFrame, groups: DataFrame, users: DataFrame, create_users: DataFrame,
                create_groups: DataFrame, moved: DataFrame, gui_access: int) -> tuple[DataFrame, DataFrame]:
    """The next ``user_groups`` and ``access_users`` snapshots with these memberships, in their own layouts.

    Created groups stay even when they are empty.  ``moved`` lists the
    usernames whose groups changed; other users keep their own lists.
    """
    blank = lambda table, c: F.array().cast(table.schema[c].dataType).alias(c)
    lname = lambda c: F.lower(c).alias("lname")
    wanted = create_groups.select("name").unionByName(memberships.select(F.col("group").alias("name")))
    new_groups = (wanted.join(groups.select(lname("name")), F.lower("name") == F.col("lname"), "left_anti")
                  .groupBy(lname("name")).agg(F.min("name").alias("name"))
                  .select(derived_id(F.lit("group"), F.col("lname")).alias("usrgrpid"), "name",
                          F.lit(gui_access).alias("gui_access"), F.lit(0).alias("users_status"),
                          F.lit(0).alias("debug_mode"), blank(groups, "users"), blank(groups, "hostgroup_rights"),
                          blank(groups, "tag_filters")))
    new_users = create_users.select(
        derived_id(F.lit("user"), F.lower("username")).alias("userid"), "username",
        F.lit(None).cast("string").alias("name"), F.lit("").alias("surname"), "roleid",
        F.lit("0").alias("autologout"), blank(users, "usrgrps"), blank(users, "medias"))
    all_groups, all_users = groups.unionByName(new_groups), users.unionByName(new_users)

    listed = groups.select(F.explode("users").alias("u")).select("u.userid", "u.username")
    user_ids = all_users.select("userid", "username").unionByName(listed).where("userid IS NOT NULL").groupBy(
        F.lower("username").alias("luser")).agg(F.min("userid").alias("userid"))
    edges = memberships.withColumn("luser", F.lower("username")).join(user_ids, "luser").join(
        all_groups.select(F.lower("name").alias("lgroup"), "usrgrpid", "name"), F.lower("group") == F.col("lgroup"))
    members = edges.groupBy("usrgrpid").agg(F.array_sort(F.collect_set(F.struct("userid", "username"))).alias("members"))
    own = edges.join(moved.select(F.lower("username").alias("luser")).distinct(), "luser", "left_semi").groupBy(
        "userid").agg(F.array_sort(F.collect_set(F.struct("usrgrpid", "name"))).alias("own"))
    next_groups = all_groups.join(members, "usrgrpid", "left").withColumn(
        "users", F.coalesce("members", blank(groups, "users"))).select(groups.columns)
    next_users = all_users.join(own, "userid", "left").withColumn(
        "usrgrps", F.coalesce("own", "usrgrps")).select(users.columns)
    return next_groups, next_users


def dashboard_user_memberships(mappings: DataFrame, desired: DataFrame,
                               teams: DataFrame) -> DataFrame:
    """Dashboard organization and team memberships implied by directory group mappings.

    Organization rows: each directory user in a mapped group gets the role of
    the first matching group mapping of the organization's file.  A ``*``
    mapping (every directory user) is one row with login ``*``; it applies to
    users that no earlier group mapping matched.  Team rows: members of a
    directory group belong to the organization's team of the same name,
    ignoring case.  Columns: ``kind`` (org or team), ``org_id``, ``team_id``,
    ``team_name``, ``login`` and ``role``.
    """
    members = desired.filter(F.col("user").isNotNull()).select(
        F.lower("group").alias("lgroup"), F.col("user").alias("login")).distinct()
    named = mappings.filter(F.col("group").isNotNull()).join(
        members, F.lower(mappings["group"]) == members["lgroup"])
    star = mappings.filter(F.col("group").isNull()).groupBy("org_id").agg(
        F.min_by("org_role", "pos").alias("role"), F.min("pos").alias("star_pos"))
    chosen = named.groupBy("org_id", F.lower("login").alias("llogin")).agg(
        F.min_by(F.struct("pos", "login", "org_role"), "pos").alias("m"))
    before_star = chosen.join(star.select("org_id", "star_pos"), "org_id", "left").filter(
        F.col("star_pos").isNull() | (F.col("m.pos") < F.col("star_pos")))
    null_team = [F.lit(None).cast("bigint").alias("team_id"), F.lit(None).cast("string").alias("team_name")]
    org_rows = before_star.select(
        F.lit("org").alias("kind"), "org_id", *null_team, F.col("m.login").alias("login"),
        F.col("m.org_role").alias("role")).unionByName(star.select(
            F.lit("org").alias("kind"), "org_id", *null_team, F.lit("*").alias("login"), "role"))
    team_rows = (teams.select("org_id", "team_id", F.col("name").alias("team_name"),
                              F.lower("name").alias("lgroup"))
                 .join(members, "lgroup")
                 .select(F.lit("team").alias("kind"), "org_id", "team_id", "team_name", "login",
                         F.lit("Member").alias("role")).distinct())
    return org_rows.unionByName(team_rows)


def effective_members(entries: DataFrame) -> DataFrame:
    """Accounts that belong to each directory group, directly or through groups in it.

    Takes ``directory_entries``.  Returns ``(group_dn, account, depth)`` with the
    fewest memberships between the two, 1 for direct members.  Circles of groups
    are followed once.  Entries with the same dn are one group; a group without
    accounts keeps one row with nulls.  Membership in a dn without a group entry
    doesn't count.
    """
    groups = entries.where("is_group and dn <> ''").select(F.col("dn").alias("group_dn")).distinct()
    member_of = lambda rows, name: rows.select(name, F.explode("member_of").alias("group_dn")).join(
        groups, "group_dn", "left_semi").distinct()
    nested = member_of(entries.where("is_group and dn <> ''"), "dn").join(
        groups.toDF("dn"), "dn", "left_semi").select(F.col("dn").alias("start"), F.col("group_dn").alias("reached"))
    inside = groups.select(F.col("group_dn").alias("start"), F.col("group_dn").alias("reached"), F.lit(0).alias("hops"))
    direct = member_of(entries.where("is_user and account <> ''"), "account").withColumnRenamed("group_dn", "start")
    found = (direct.join(inside.unionByName(reachable(nested)), "start").groupBy(F.col("reached").alias("group_dn"), "account")
             .agg((F.min("hops") + 1).cast("int").alias("depth")))
    return groups.join(found, "group_dn", "left").select("group_dn", "account", "depth")
