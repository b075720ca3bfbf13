"""Planned work: spreadsheet rows to maintenance windows, targets and a change plan.

A work order's schedule is free text such as
``05.01.2026-06.01.2026 с 19:30 по 19:00 (резерв 09.01.2026 19:30 - 14.01.2026 17:00)``.
The text is cut into pieces; pieces starting with ``d.M.yyyy`` are dates and
other pieces holding ``H:mm`` are times.  A fixed rule table picks which
dates and times make the window, using the reserve date once the main date
has passed.  Everything is column expressions over each row's piece arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions.text import clean_host_list, has_word_char
from opslens.functions.timefn import SECONDS_PER_DAY, duration_seconds, let, local_date, wall_to_epoch
from opslens.operators.maintenance import MAX_NAME_CHARS, maintenance_periods
from opslens.operators.matching import pattern_join
from opslens.operators.topology import host_group_sets, host_groups

DATE_RE = r"^\d{1,2}\.\d{1,2}\.\d{4}"
PADDED_DATE_RE = r"^\d{2}\.\d{2}\.\d{4}"
TIME_RE = r"\d{1,2}:\d{2}"
PIECE_SPLIT = r"(?U)<br>|[\s\-()]"


def readable(work: DataFrame) -> DataFrame:
    """Rows whose plan name or schedule has a letter or digit of any script."""
    return work.filter(has_word_char("plan_name") | has_word_char("item_text"))


def _parse_date(token: Column) -> Column:
    return F.to_date(F.try_to_timestamp(token, F.lit("d.M.yyyy")))


def planned_work_scan(work: DataFrame, work_date: str) -> tuple[DataFrame, DataFrame]:
    """Rows starting on ``work_date`` with readable text, one per work_id.

    The leading ``d.M.yyyy`` of ``work_start`` is compared as a date, so
    ``1.10.2025`` never matches ``31.10.2025``.  Returns the kept rows and
    the rows dropped because ``work_start`` holds no readable date.
    """
    work = work.dropDuplicates(["work_id"])
    start = _parse_date(F.regexp_extract("work_start", DATE_RE.replace("^", "^(") + ")", 1))
    with_date = work.withColumn("_start_day", start)
    kept = readable(with_date.filter(F.col("_start_day") == F.to_date(F.lit(work_date))))
    dropped = with_date.filter(F.col("work_start").isNotNull() & F.col("_start_day").isNull())
    return (kept.drop("_start_day"),
            dropped.drop("_start_day").withColumn("reason", F.lit("unreadable work_start date")))


def schedule_tokens(item_text: Column) -> tuple[Column, Column]:
    """Date tokens and time tokens of a schedule text, each in text order."""
    pieces = F.split(F.coalesce(item_text, F.lit("")), PIECE_SPLIT)
    dates = F.transform(F.filter(pieces, lambda p: p.rlike(DATE_RE)),
                        lambda p: F.regexp_extract(p, "(" + DATE_RE[1:] + ")", 1))
    times = F.transform(F.filter(pieces, lambda p: ~p.rlike(DATE_RE) & p.rlike(TIME_RE)),
                        lambda p: F.regexp_extract(p, "(" + TIME_RE + ")", 1))
    return dates, times


def _wall(date_tok: Column, time_tok: Column) -> Column:
    day = _parse_date(date_tok)
    h = F.regexp_extract(time_tok, r"^(\d{1,2}):", 1).cast("int")
    m = F.regexp_extract(time_tok, r":(\d{2})$", 1).cast("int")
    ok = (h >= 0) & (h <= 23) & (m >= 0) & (m <= 59)
    wall = F.timestamp_add("MINUTE", h * 60 + m, day.cast("timestamp_ntz"))
    return F.when(ok, wall)


def planned_work_windows(work: DataFrame, as_of: int, tz: str) -> tuple[DataFrame, DataFrame]:
    """Maintenance window of each work order, and rejected orders with a reason.

    Rule table (D dates, T times, n their total, past = D0 before the local
    date of ``as_of``), first match wins:
    past and n <= 6: D1 T2 - D1 T3; past and n > 6: D2 T2 - D3 T3;
    n >= 8: D0 T0 - D1 T1; n <= 4 with two dd.MM.yyyy dates: D0 T0 - D1 T1;
    otherwise D0 T0 - D0 T1.  An end of 24:00, or 00:00 on the start date,
    becomes 23:59.
    """
    today = local_date(F.lit(as_of).cast("bigint"), tz)

    def pick(r: Column) -> Column:
        dates, times = r["D"], r["T"]
        d = lambda i: F.get(dates, i)
        t = lambda i: F.get(times, i)
        n = F.size(dates) + F.size(times)
        padded = F.size(F.filter(dates, lambda x: x.rlike(PADDED_DATE_RE)))
        past = _parse_date(d(0)) < today

        def choice(sd, st, ed, et):
            return F.struct(F.size(dates).alias("nd"), F.size(times).alias("nt"),
                            sd.alias("sd"), st.alias("st"), ed.alias("ed"), et.alias("et"))
        return (F.when(past & (n <= 6), choice(d(1), t(2), d(1), t(3)))
                .when(past & (n > 6), choice(d(2), t(2), d(3), t(3)))
                .when(n >= 8, choice(d(0), t(0), d(1), t(1)))
                .when((n <= 4) & (padded >= 2), choice(d(0), t(0), d(1), t(1)))
                .otherwise(choice(d(0), t(0), d(0), t(1))))

    def walls(p: Column) -> Column:
        same_day = _parse_date(p["sd"]) == _parse_date(p["ed"])
        end_time = (F.when(p["et"] == "24:00", F.lit("23:59"))
                    .when((p["et"] == "00:00") & same_day, F.lit("23:59"))
                    .otherwise(p["et"]))
        return F.struct(p["nd"].alias("nd"), p["nt"].alias("nt"),
                        p["sd"].alias("sd"), p["st"].alias("st"),
                        p["ed"].alias("ed"), p["et"].alias("et"),
                        _wall(p["sd"], p["st"]).alias("sw"), _wall(p["ed"], end_time).alias("ew"))

    def epochs(w: Column) -> Column:
        return F.struct(w["nd"].alias("nd"), w["nt"].alias("nt"), w["sd"].alias("sd"),
                        w["st"].alias("st"), w["ed"].alias("ed"), w["et"].alias("et"),
                        w["sw"].alias("sw"), w["ew"].alias("ew"),
                        wall_to_epoch(w["sw"], tz).alias("s"), wall_to_epoch(w["ew"], tz).alias("e"))

    def outcome(x: Column) -> Column:
        reason = (F.when(x["nd"] == 0, F.lit("no date in schedule"))
                  .when(x["nt"] == 0, F.lit("no time in schedule"))
                  .when(x["sd"].isNull() | x["ed"].isNull(), F.lit("missing date token"))
                  .when(x["st"].isNull() | x["et"].isNull(), F.lit("missing time token"))
                  .when(x["sw"].isNull() | x["ew"].isNull(), F.lit("invalid date or time"))
                  .when(x["e"] <= x["s"], F.lit("end not after start")))
        return F.struct(x["s"].alias("start_date"), x["e"].alias("end_date"), reason.alias("reason"))

    dates, times = schedule_tokens(F.col("item_text"))
    tokens = F.struct(dates.alias("D"), times.alias("T"))
    out = let(let(let(let(tokens, pick), walls), epochs), outcome)
    w = work.select("work_id", out.alias("w")).select("work_id", "w.*")
    accepted = w.filter(F.col("reason").isNull()).select(
        "work_id", "start_date", "end_date",
        ((F.col("end_date") - F.col("start_date")) / 60).cast("bigint").alias("minutes"))
    rejected = w.filter(F.col("reason").isNotNull()).select("work_id", "reason")
    return accepted, rejected


def planned_work_targets(work: DataFrame, hosts: DataFrame,
                         keep_chars: str | None = None) -> DataFrame:
    """Resolve each order's host list and host group.

    ``hostids``: hosts whose name contains a cleaned name, ignoring case.
    ``groupids``: groups whose name equals ``hostgroup`` exactly.
    ``not_found``: cleaned names (list order, no repeats) equal to no host
    name ignoring case.
    """
    hosts = hosts.filter(F.col("status").isin(0, 1))
    clean = clean_host_list("host") if keep_chars is None else clean_host_list("host", keep_chars)
    names = work.select("work_id", F.posexplode(clean).alias("pos", "wanted"))
    hits = pattern_join(names.select("work_id", F.col("wanted").alias("term"),
                                     F.lit("substring").alias("mode")),
                        hosts.select("hostid", F.col("host").alias("value")))
    hostids = hits.groupBy("work_id").agg(F.array_sort(F.collect_set("hostid")).alias("hostids"))

    known = hosts.select(F.lower("host").alias("lname")).distinct()
    missing = names.join(known, F.lower(names["wanted"]) == known["lname"], "left_anti")
    not_found = missing.groupBy("work_id").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("pos", "wanted"))),
                                     lambda s: s["wanted"])).alias("not_found"))

    groups = host_groups(hosts).select("groupid", F.col("group_name").alias("hostgroup")).distinct()
    gids = (work.select("work_id", "hostgroup").join(groups, "hostgroup")
            .groupBy("work_id").agg(F.array_sort(F.collect_set("groupid")).alias("groupids")))

    empty_long = F.array().cast("array<bigint>")
    return (work.select("work_id").distinct()
            .join(hostids, "work_id", "left").join(gids, "work_id", "left")
            .join(not_found, "work_id", "left")
            .select("work_id",
                    F.coalesce("hostids", empty_long).alias("hostids"),
                    F.coalesce("groupids", empty_long).alias("groupids"),
                    F.coalesce("not_found", F.array().cast("array<string>")).alias("not_found")))


def create_description(name: Column, description: Column) -> Column:
    """Name, a blank line, then the non-blank ``;`` or line-break pieces, one per line."""
    pieces = F.transform(F.split(F.coalesce(description, F.lit("")), r";|\r\n|\r|\n"),
                         lambda p: F.trim(p))
    body = F.array_join(F.filter(pieces, lambda p: p != ""), "\n")
    return F.concat_ws("\n", name, F.lit(""), body)


def planned_work_change_plan(orders: DataFrame, windows: DataFrame, targets: DataFrame,
                             matches: DataFrame, maintenances: DataFrame) -> DataFrame:
    """Dry-run plan: create, update, noUpdate or ambiguous per work order.

    ``orders`` are the day's readable rows; only orders with an accepted
    window are planned.
    """
    per_order = matches.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("n_match"), F.min("maintenanceid").alias("only_match"))
    base = (orders.select("work_id", "plan_name", "description")
            .join(windows, "work_id")
            .join(targets, "work_id", "left")
            .join(per_order, "work_id", "left"))
    n_match = F.coalesce("n_match", F.lit(0))
    base = base.withColumn("maintenanceid", F.when(n_match == 1, F.col("only_match")))
    existing = maintenances.select(
        F.col("maintenanceid").alias("mid"), F.col("hostids").alias("old_hostids"),
        F.col("timeperiods").alias("old_periods"))
    base = base.join(existing, base["maintenanceid"] == existing["mid"], "left")
    period = F.col("end_date") - F.col("start_date")
    same_period = F.exists(
        F.coalesce("old_periods", F.array()),
        lambda p: (p["start_date"] == F.col("start_date")) & (p["period"] == period))
    action = (F.when(n_match == 0, "create").when(n_match > 1, "ambiguous")
              .when(same_period, "noUpdate").otherwise("update"))
    base = base.withColumn("action", action)
    name = F.substring("plan_name", 1, MAX_NAME_CHARS)
    empty_long = F.array().cast("array<bigint>")
    resolved = F.coalesce("hostids", empty_long)
    keep_old = (F.col("action") == "update") & (F.size(resolved) == 0)
    return base.select(
        "work_id", "action", "maintenanceid", name.alias("name"),
        "start_date", period.alias("period"),
        F.when(keep_old, F.coalesce("old_hostids", empty_long)).otherwise(resolved).alias("hostids"),
        F.when(F.col("action") == "create", F.coalesce("groupids", empty_long))
        .otherwise(empty_long).alias("groupids"),
        F.when(F.col("action") == "create", F.lit(0)).cast("int").alias("maintenance_type"),
        F.when(F.col("action") == "create", create_description(name, F.col("description")))
        .alias("description"))


_ID_MASK = 0x3FFFFFFFFFFFFFFF
_NEW_ID_BIT = 0x4000000000000000


def _derived_id(*cols: Column) -> Column:
    """A positive id derived from a natural key, in a range sequential ids never reach."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(_ID_MASK)).bitwiseOR(F.lit(_NEW_ID_BIT))


def maintenance_apply(maintenances: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a change plan into the maintenance snapshot.

    Creates sharing a name become one maintenance with their distinct
    periods; a create needs at least one host or group.  Updates append their
    period, replace the hosts when the plan supplies any, and extend
    ``active_till`` to cover the new window.  A plan may give ``period_text``
    (``1d;6h;30m``) instead of ``period``.  ``noUpdate`` and ``ambiguous``
    rows change nothing.  New ids are derived from the natural key (name,
    and name plus window for periods), so re-applying a plan is idempotent.
    Returns the next snapshot and the rejected plan rows.
    """
    if "period_text" in plan.columns:
        plan = plan.withColumn("period", F.coalesce("period", duration_seconds(F.col("period_text"))))
    creates = plan.filter(F.col("action") == "create")
    bad = creates.filter((F.size("hostids") == 0) & (F.size("groupids") == 0))
    creates = creates.join(bad.select("work_id"), "work_id", "left_anti")
    new_period = F.struct(
        _derived_id(F.col("name"), F.col("start_date"), F.col("period")).alias("timeperiodid"),
        F.lit(0).alias("timeperiod_type"), F.col("start_date").alias("start_date"),
        F.col("period").alias("period"), F.lit(1).alias("every"), F.lit(0).alias("month"),
        F.lit(0).alias("dayofweek"), F.lit(0).alias("day"), F.lit(0).alias("start_time"))
    new_rows = creates.groupBy("name").agg(
        F.first("description", ignorenulls=True).alias("description"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hostids")))).alias("hostids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("groupids")))).alias("groupids"),
        F.array_sort(F.array_distinct(F.collect_list(new_period))).alias("timeperiods"),
        F.min("start_date").alias("active_since"),
        F.max(F.col("start_date") + F.col("period")).alias("active_till"))
    new_rows = new_rows.select(
        _derived_id(F.col("name")).alias("maintenanceid"), "name", "description",
        F.lit(0).alias("maintenance_type"), "active_since", "active_till",
        F.lit(0).alias("tags_evaltype"), "timeperiods", "hostids", "groupids",
        F.array().cast("array<struct<tag:string,operator:int,value:string>>").alias("tags"))

    updates = plan.filter(F.col("action") == "update").groupBy("maintenanceid").agg(
        F.array_distinct(F.collect_list(new_period)).alias("add_periods"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hostids")))).alias("new_hosts"),
        F.max(F.col("start_date") + F.col("period")).alias("last_end"))
    merged = maintenances.join(updates, "maintenanceid", "left")
    existing_keys = F.transform("timeperiods", lambda p: F.struct(p["start_date"], p["period"]))
    appended = F.filter(F.coalesce("add_periods", F.array()),
                        lambda p: ~F.array_contains(existing_keys,
                                                    F.struct(p["start_date"], p["period"])))
    out_cols = []
    for c in maintenances.columns:
        if c == "timeperiods":
            out_cols.append(F.concat("timeperiods", appended).alias(c))
        elif c == "hostids":
            out_cols.append(F.when(F.size(F.coalesce("new_hosts", F.array())) > 0, F.col("new_hosts"))
                            .otherwise(F.col("hostids")).alias(c))
        elif c == "active_till":
            out_cols.append(F.greatest("active_till", F.coalesce("last_end", F.col("active_till")))
                            .alias(c))
        else:
            out_cols.append(F.col(c))
    next_snapshot = merged.select(*out_cols).unionByName(
        new_rows.join(maintenances.select("maintenanceid"), "maintenanceid", "left_anti"))
    rejected = bad.select("work_id", F.lit("create needs a host or a group").alias("reason"))
    return next_snapshot, rejected


def outer_periods(periods: DataFrame, owner: list[str]) -> DataFrame:
    """Periods without those that lie inside another one of the same owner."""
    earlier = Window.partitionBy(*owner).orderBy("m_start", F.desc("m_end")).rowsBetween(Window.unboundedPreceding, -1)
    return periods.withColumn("reached", F.max("m_end").over(earlier)).filter(
        F.col("reached").isNull() | (F.col("m_end") > F.col("reached"))).drop("reached")


def planned_work_uncovered(windows: DataFrame, targets: DataFrame, maintenances: DataFrame,
                           hosts: DataFrame) -> DataFrame:
    """Planned work on hosts that no one-time maintenance period fully covers.

    One row per (work order, resolved host) whose window ``[start_date,
    end_date)`` lies inside no one-time period of a maintenance targeting the
    host directly or through one of its groups.  Periods are spelled out as one
    row per UTC day, so an order meets only its host's periods of the day it starts.
    """
    day = lambda second: F.floor(second / SECONDS_PER_DAY)
    periods = maintenance_periods(maintenances).filter(F.col("timeperiod_type") == 0).select(
        "maintenanceid", F.col("start_date").alias("m_start"), F.col("end_date").alias("m_end")).filter(
        "m_start <= m_end").withColumn("day", F.explode(F.sequence(day(F.col("m_start")), day(F.col("m_end")))))
    target = lambda kind, ids: F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("target")))
    covering = maintenances.select("maintenanceid", F.inline(F.concat(
        target("host", F.col("hostids")), target("group", F.col("groupids"))))).join(periods, "maintenanceid")
    covering = outer_periods(covering, ["kind", "target", "day"])
    work_hosts = (windows.join(targets.select("work_id", F.explode("hostids").alias("hostid")), "work_id")
                  .select("work_id", "hostid", "start_date", "end_date"))
    groupids = F.coalesce("groupids", F.array().cast("array<bigint>"))
    sought = work_hosts.join(host_group_sets(hosts), "hostid", "left").select(
        "work_id", "hostid", "start_date", "end_date", day(F.col("start_date")).alias("day"),
        F.inline(F.concat(target("host", F.array("hostid")), target("group", groupids))))
    covered = sought.join(covering, ["kind", "target", "day"]).filter(
        (F.col("m_start") <= F.col("start_date")) & (F.col("end_date") <= F.col("m_end"))
    ).select("work_id", "hostid").distinct()
    return (work_hosts.join(covered, ["work_id", "hostid"], "left_anti")
            .join(hosts.select("hostid", "host"), "hostid", "left")
            .select("work_id", "hostid", "host", "start_date", "end_date"))
