"""Dashboards, who may see them, and lookups of dashboard users, teams and organizations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dashboard permission levels.
PERMISSION_LABELS = {1: "View", 2: "Editor", 4: "Admin"}


def dashboard_permissions(dashboards: DataFrame) -> DataFrame:
    """One row per folder and dashboard with its folder title and sorted team, user
    and role grants (``principal:level``); items without grants keep empty lists."""
    level = F.coalesce(*[F.when(F.col("permission") == k, F.lit(v)) for k, v in PERMISSION_LABELS.items()],
                       F.col("permission").cast("string"))
    labelled = dashboards.select("dashboard_id", F.inline("grants")).select("dashboard_id", "kind", F.concat_ws(":", "principal", level).alias("grant"))
    per_item = labelled.groupBy("dashboard_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("grant")))).alias(f"{k}_grants")
          for k in ["team", "user", "role"]])
    folders = dashboards.filter("is_folder").select(
        F.col("dashboard_id").alias("folder_id"), F.col("title").alias("folder_title"))
    empty = F.array().cast("array<string>")
    return (dashboards.join(folders, "folder_id", "left").join(per_item, "dashboard_id", "left")
            .select("dashboard_id", "title", "is_folder", "folder_id", "folder_title",
                    *[F.coalesce(f"{k}_grants", empty).alias(f"{k}_grants") for k in ["team", "user", "role"]]))


def effective_access(dashboards: DataFrame, users: DataFrame) -> DataFrame:
    """The strongest permission of every user on every dashboard, and the kinds of grant that give it.

    A dashboard also takes the grants of its folder.  Users are spelled out as
    the principals that stand for them in each of their organizations, so
    grants meet them by equality.
    """
    boards = dashboards.where("NOT is_folder").select("dashboard_id", "org_id", "folder_id", "grants")
    folders = dashboards.select(F.col("dashboard_id").alias("folder_id"), F.inline("grants"))
    shape = ["dashboard_id", "org_id", "kind", "principal", "permission"]
    grants = boards.select("dashboard_id", "org_id", F.inline("grants")).select(shape).unionByName(
        boards.drop("grants").join(folders, "folder_id").select(shape)).where(
        F.col("kind").isin("user", "team", "role")).unionByName(boards.select(
            "dashboard_id", "org_id", F.lit("admin").alias("kind"), F.lit("Admin").alias("principal"),
            F.lit(4).alias("permission"))).where("permission IS NOT NULL").distinct()
    member = users.select("user_id", "teams", F.explode("orgs").alias("org")).select(
        "user_id", "teams", "org.org_id", "org.role")
    stands_for = lambda kind, principal: F.struct(F.lit(kind).alias("kind"), principal.alias("principal"))
    principals = member.select("user_id", "org_id", F.inline(F.concat(
        F.array(stands_for("user", F.col("user_id").cast("string")), stands_for("role", F.col("role")),
                stands_for("admin", F.col("role"))),
        F.transform("teams", lambda t: stands_for("team", t["team_id"].cast("string")))))).distinct()
    kinds = ["admin", "role", "team", "user"]
    best = grants.join(principals, ["org_id", "kind", "principal"]).groupBy("user_id", "dashboard_id").agg(
        F.max("permission").alias("permission"),
        *[F.max(F.when(F.col("kind") == k, F.col("permission"))).alias(k) for k in kinds])
    return best.select("user_id", "dashboard_id", "permission", F.array_compact(F.array(
        *[F.when(F.col(k) == F.col("permission"), F.lit(k)) for k in kinds])).alias("sources"))


def dashboard_lookup(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Memberships that each lookup of a user, team or organization finds.

    Users and teams are found by id, without one by text; organizations by
    name, without one by id.  A found user without memberships keeps one row.
    """
    asked = requests.where(F.col("lookup").isNotNull()).select("request_id", "lookup.*")
    who = ["user_id", "login"]
    orgs = users.select(*who, F.inline("orgs")).select(
        *who, F.lit("organization").alias("kind"), F.col("org_id").alias("target_id"), F.col("name").alias("target"),
        "role")
    teams = users.select(*who, F.inline("teams")).select(
        *who, F.lit("team").alias("kind"), F.col("team_id").alias("target_id"), F.col("name").alias("target"),
        F.lit(None).cast("string").alias("role"))
    memberships = orgs.unionByName(teams)

    def found(entity: str, rows: DataFrame, id_column: str, texts: list[str], by_id: str) -> DataFrame:
        wanted = asked.where(F.col("entity") == entity)
        ids = wanted.where(by_id).select("request_id", F.col("id").alias(id_column))
        terms = wanted.where(f"NOT ({by_id})").select("request_id", "term")
        hits = [rows.join(ids, id_column)] + [rows.join(terms, F.col(text) == F.col("term")) for text in texts]
        return reduce(DataFrame.unionByName, [hit.select("request_id", *rows.columns) for hit in hits])

    people = found("user", users.select(*who, "email"), "user_id", ["login", "email"], "id IS NOT NULL")
    of_users = people.select("request_id", *who).distinct().join(memberships.drop("login"), "user_id", "left")
    return of_users.unionByName(found("team", teams, "target_id", ["target"], "id IS NOT NULL")).unionByName(
        found("organization", orgs, "target_id", ["target"], "term IS NULL")).distinct().select(
        "request_id", *who, "kind", "target_id", "target", "role")
