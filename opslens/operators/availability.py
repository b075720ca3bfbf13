"""Host availability: time lost to serious problems outside planned maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.timefn import SECONDS_PER_DAY, utc_date
from opslens.operators.problems import problem_hosts
from opslens.operators.topology import host_groups

SERIOUS = [4, 5]


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Intervals ``[since, until)`` cut at UTC midnight, each piece with its ``day``."""
    first_day, last_day = [F.floor(c / SECONDS_PER_DAY) for c in [F.col("since"), F.col("until") - 1]]
    midnight = F.col("day") * SECONDS_PER_DAY
    return intervals.withColumn("day", F.explode(F.sequence(first_day, last_day))).withColumns(
        {"since": F.greatest("since", midnight), "until": F.least("until", midnight + SECONDS_PER_DAY)})


def united_by_day(intervals: DataFrame, owner: str) -> DataFrame:
    """Each owner's time per UTC day as intervals that neither overlap nor touch."""
    in_order = Window.partitionBy(owner, "day").orderBy("since", "until")
    so_far = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(so_far.isNull() | (so_far < F.col("since")), 1).otherwise(0)
    return split_by_day(intervals).withColumn("starts", starts).withColumn(
        "part", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        owner, "day", "part").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("part")


def host_availability(problems: DataFrame, triggers: DataFrame, items: DataFrame, hosts: DataFrame,
                      maintenances: DataFrame, first_month: str, last_month: str, as_of: int) -> DataFrame:
    """Planned time, lost time and availability per monitored host and UTC month.

    Intervals are cut at midnight and each host's day is swept by itself, so
    neither a noisy host nor a long outage makes one large group.  Maintenances of
    a group are united before its hosts get them, so more overlapping ones make no
    more rows.  Overlaps count once, and planned time is never lost time.
    """
    monitored = hosts.where(F.col("status") == 0).select("hostid").distinct()
    days = lambda date: F.unix_date(date).cast("bigint")
    months = monitored.select("hostid", F.explode(F.sequence(
        F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.withColumn("seconds", SECONDS_PER_DAY * (days(F.add_months("month", 1)) - days(F.col("month"))))
    start = days(F.lit(first_month).cast("date")) * SECONDS_PER_DAY
    end = days(F.add_months(F.lit(last_month).cast("date"), 1)) * SECONDS_PER_DAY

    serious = problems.where(F.col("severity").isin(SERIOUS)).select(
        "objectid", F.col("clock").alias("since"),
        F.when(F.col("r_clock") == 0, as_of).otherwise(F.col("r_clock")).alias("until"))
    down = problem_hosts(serious, triggers, items).select(
        "hostid", "since", "until", F.lit(1).alias("down"), F.lit(0).alias("planned"))
    periods = maintenances.select("hostids", "groupids", F.explode("timeperiods").alias("p")).where(
        "p.timeperiod_type = 0").select("hostids", "groupids", F.col("p.start_date").alias("since"),
                                        (F.col("p.start_date") + F.col("p.period")).alias("until"))
    within = lambda rows: rows.withColumns(
        {"since": F.greatest("since", start), "until": F.least("until", end)}).where("since < until")
    of_groups = united_by_day(within(periods.select(F.explode("groupids").alias("groupid"), "since", "until")), "groupid")
    of_hosts = split_by_day(within(periods.select(F.explode("hostids").alias("hostid"), "since", "until")))
    planned = of_groups.join(host_groups(hosts).select("hostid", "groupid").distinct(), "groupid").drop(
        "groupid").unionByName(of_hosts).withColumns({"down": F.lit(0), "planned": F.lit(1)})

    # Edges of one host's day stay where its intervals are, and edges of one second share their sums.
    cut = split_by_day(within(down)).unionByName(planned).join(monitored, "hostid", "left_semi").repartition("hostid", "day")
    edge = lambda at, sign: F.struct(
        F.col(at).alias("at"), (F.col("down") * sign).alias("down"), (F.col("planned") * sign).alias("planned"))
    edges = cut.select("hostid", "day", F.inline(F.array(edge("since", 1), edge("until", -1))))
    sweep = Window.partitionBy("hostid", "day").orderBy("at")
    stretches = edges.select(
        "hostid", "at", (F.lead("at").over(sweep) - F.col("at")).alias("length"),
        F.sum("down").over(sweep).alias("down"), F.sum("planned").over(sweep).alias("planned"))
    total = lambda counts: F.coalesce(F.sum(F.when(counts, F.col("length"))), F.lit(0))
    sums = stretches.groupBy("hostid", F.trunc(utc_date("at"), "month").alias("month")).agg(
        total(F.col("planned") > 0).alias("planned_seconds"),
        total((F.col("planned") == 0) & (F.col("down") > 0)).alias("down_seconds"))
    filled = months.join(sums, ["hostid", "month"], "left").fillna(0, ["planned_seconds", "down_seconds"])
    working = F.nullif(F.col("seconds") - F.col("planned_seconds"), F.lit(0))
    return filled.select("hostid", "month", "planned_seconds", "down_seconds",
                         (100 * (1 - F.col("down_seconds") / working)).alias("availability"))
