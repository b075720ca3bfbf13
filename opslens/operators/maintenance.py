"""Maintenance board, description mining, plan-name matching and calendar ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.timefn import calendar_age, let, local_date, local_wall
from opslens.operators.matching import pattern_join

# Board filters: periods shorter than 60 days, ended less than 10 minutes ago,
# started or starting within 14 days.
MAX_PERIOD_SECONDS = 5_184_000
END_GRACE_SECONDS = 600
START_HORIZON_SECONDS = 1_209_600

# Name length limit of a maintenance.
MAX_NAME_CHARS = 128


def maintenance_periods(maintenances: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per maintenance and time period, with ``end_date = start_date + period``."""
    carry = list(carry or [])
    return maintenances.select(
        "maintenanceid", "name", "description", "maintenance_type", *carry,
        F.explode("timeperiods").alias("tp")
    ).select(
        "maintenanceid", "name", "description", "maintenance_type", *carry,
        F.col("tp.timeperiodid").alias("timeperiodid"),
        F.col("tp.timeperiod_type").alias("timeperiod_type"),
        F.col("tp.start_date").alias("start_date"),
        F.col("tp.period").alias("period"),
        (F.col("tp.start_date") + F.col("tp.period")).alias("end_date"))


def _band(pct: Column) -> Column:
    return (F.when(pct.isNull(), F.lit(None).cast("string"))
            .when(pct >= 90, "dark-red").when(pct >= 70, "red")
            .when(pct >= 40, "#EAB839").otherwise("green"))


def maintenance_board(maintenances: DataFrame, as_of: int | Column, tz: str,
                      legacy: bool = False) -> DataFrame:
    """Current and upcoming periods with time left, percentage left and colour band.

    ``legacy=False`` counts true minutes and a true 14-day horizon.
    ``legacy=True`` reproduces the original dashboard formula: minutes from
    a calendar interval of wall times with 43,200 minutes a month and 1,140
    a day, and a horizon on the interval's day and month parts.  ``as_of``
    may be a column, so each snapshot row can carry its own board time.
    """
    maintenances = maintenances.withColumn(
        "_as_of", (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("bigint"))
    p = maintenance_periods(maintenances, carry=["_as_of"])
    as_of_l = F.col("_as_of")
    p = p.filter((F.col("period") < MAX_PERIOD_SECONDS)
                 & (as_of_l < F.col("end_date") + END_GRACE_SECONDS))
    left = F.col("end_date") - as_of_l
    p = p.withColumn("start_local", local_wall("start_date", tz)) \
         .withColumn("end_local", local_wall("end_date", tz)) \
         .withColumn("left_seconds", left)
    if legacy:
        now_local = local_wall(as_of_l, tz)
        near = let(calendar_age(F.col("start_local"), now_local),
                   lambda a: (a["days"] < 14) & (a["months"] < 1))
        p = p.filter(near)
        minutes_left = let(calendar_age(F.col("end_local"), now_local),
                           lambda a: 43200 * a["months"] + 1140 * a["days"]
                           + 60 * a["hours"] + a["minutes"]).cast("bigint")
    else:
        p = p.filter(F.col("start_date") < as_of_l + START_HORIZON_SECONDS)
        minutes_left = F.expr("left_seconds div 60")
    total = F.expr("period div 60")
    pct = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        100.0 * minutes_left / total.cast("double"))
    pct = F.when(pct > 100, F.lit(100.0)).otherwise(pct)
    return p.select(
        "maintenanceid", "timeperiodid", "name", "description", "period",
        "start_local", "end_local", "left_seconds",
        pct.alias("pct_left"), _band(pct).alias("band"))


def maintenance_annotations(maintenances: DataFrame, marker: str,
                            mail_pattern: str = r"(?i)@.*\.ru") -> DataFrame:
    """Ownership mined from descriptions: plan item numbers, mail lines, marker lines.

    All work stays inside each row's line array; no explode or shuffle.
    """
    lines = F.split(F.coalesce(F.col("description"), F.lit("")), r"\r\n|\r|\n")
    tag = r"(?iu)п/п|g/g"
    items = F.transform(F.filter(lines, lambda s: s.rlike(tag)),
                        lambda s: F.regexp_replace(F.regexp_replace(s, tag, ""), r"(?U)\s", ""))
    items = F.array_sort(F.array_distinct(F.filter(items, lambda s: s != "")))
    mails = F.array_join(F.filter(lines, lambda s: s.rlike(mail_pattern)), ";")
    marker_re = "(?iu)" + _quote(marker)
    marks = F.transform(F.filter(lines, lambda s: s.rlike(marker_re)),
                        lambda s: F.regexp_replace(s, r"(?U)\s", ""))
    return maintenances.select(
        "maintenanceid", items.alias("item_numbers"), mails.alias("mails"),
        F.array_sort(F.array_distinct(marks)).alias("marker_lines"))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def plan_name_pattern(plan_name: Column) -> Column:
    """Search pattern of a work order: first 128 characters, ``"`` read as ``*``."""
    return F.regexp_replace(F.substring(plan_name, 1, MAX_NAME_CHARS), '"', "*")


def maintenance_match(work: DataFrame, maintenances: DataFrame) -> DataFrame:
    """Maintenances whose name matches a work order's pattern, or whose description
    matches the pattern followed by ``*``.  One row per (work_id, maintenanceid)."""
    pattern = plan_name_pattern(F.col("plan_name"))
    terms = work.select("work_id", F.inline(F.array(
        F.struct(F.lit("name").alias("field"), pattern.alias("term")),
        F.struct(F.lit("description").alias("field"), F.concat(pattern, F.lit("*")).alias("term"))
    ))).withColumn("mode", F.lit("wildcard"))
    values = maintenances.select("maintenanceid", F.inline(F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
        F.struct(F.lit("description").alias("field"), F.col("description").alias("value")))))
    hits = pattern_join(terms, values, keys=["field"])
    agg = hits.groupBy("work_id", "maintenanceid").agg(
        F.max(F.when(F.col("field") == "name", 1).otherwise(0)).alias("n"),
        F.max(F.when(F.col("field") == "description", 1).otherwise(0)).alias("d"))
    return agg.select(
        "work_id", "maintenanceid",
        F.when((F.col("n") == 1) & (F.col("d") == 1), "both")
        .when(F.col("n") == 1, "name").otherwise("description").alias("matched_by"))


# ---------------------------------------------------------------------------
# Calendar ranges
# ---------------------------------------------------------------------------

def period_ranges(maintenances: DataFrame, tz: str) -> DataFrame:
    """One inclusive local date range per one-time period: ``range_id, begin_day, finish_day``."""
    p = maintenance_periods(maintenances).filter(F.col("timeperiod_type") == 0)
    return p.select(
        F.col("timeperiodid").alias("range_id"),
        local_date("start_date", tz).alias("begin_day"),
        local_date(F.col("end_date") - 1, tz).alias("finish_day"))


def valid_ranges(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranges into usable ones and reversed or incomplete ones (rejected)."""
    ok = (F.col("begin_day").isNotNull() & F.col("finish_day").isNotNull()
          & (F.col("begin_day") <= F.col("finish_day")))
    return ranges.filter(ok), ranges.filter(~F.coalesce(ok, F.lit(False)))


def _months_touched(ranges: DataFrame) -> DataFrame:
    first = F.trunc("begin_day", "month")
    last = F.trunc("finish_day", "month")
    return ranges.select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
                         .alias("month_start"))


def range_month_segments(ranges: DataFrame) -> DataFrame:
    """One clipped segment per calendar month a range touches; segments tile the range."""
    m = _months_touched(valid_ranges(ranges)[0])
    seg_begin = F.greatest("begin_day", "month_start")
    seg_end = F.least("finish_day", F.last_day("month_start"))
    return m.select("range_id", "month_start", seg_begin.alias("seg_begin"),
                    seg_end.alias("seg_end")).withColumn(
        "days", (F.datediff("seg_end", "seg_begin") + 1).cast("int"))


def range_calendar_days(ranges: DataFrame) -> DataFrame:
    """Every day of every month a range touches, with weekday, week of month and in-range flag.

    Weekday runs Monday 1 to Sunday 7; the week of month counts Monday-based
    weeks: ``(day + weekday_of_first - 1) div 7 + 1`` with Monday 0.
    """
    m = _months_touched(valid_ranges(ranges)[0])
    days = m.select("range_id", "begin_day", "finish_day", "month_start",
                    F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("day"))
    first_wd = F.weekday("month_start")
    return days.select(
        "range_id", "day",
        (F.weekday("day") + 1).alias("weekday"),
        (F.floor((F.dayofmonth("day") + first_wd - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.col("day").between(F.col("begin_day"), F.col("finish_day")).alias("in_range"),
        "month_start")


def range_week_grid(ranges: DataFrame) -> DataFrame:
    """Month-view grid: one row per (range, month, week) with the day number under
    each weekday column (null outside the month) and the count of in-range days.

    Computed arithmetically from each month's first weekday ``f`` (Monday 0):
    in week ``w`` weekday ``i`` holds day ``7(w-1) + i - f + 1`` when that day
    exists, so the grid needs no per-day rows and no shuffle.
    """
    m = _months_touched(valid_ranges(ranges)[0])
    f = F.weekday("month_start")
    length = F.dayofmonth(F.last_day("month_start"))
    weeks = F.sequence(F.lit(1), F.floor((length + f - 1) / 7).cast("int") + 1)
    g = m.select("range_id", "begin_day", "finish_day", "month_start",
                 f.alias("f"), length.alias("len"), F.explode(weeks).alias("week_of_month"))
    names = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    base = (F.col("week_of_month") - 1) * 7 - F.col("f") + 1
    cells = []
    for i, n in enumerate(names):
        d = base + i
        cells.append(F.when((d >= 1) & (d <= F.col("len")), d).cast("int").alias(n))
    lo = F.greatest(base, F.lit(1))
    hi = F.least(base + 6, F.col("len"))
    week_first = F.date_add("month_start", lo - 1)
    week_last = F.date_add("month_start", hi - 1)
    overlap = F.datediff(F.least("finish_day", week_last), F.greatest("begin_day", week_first)) + 1
    return g.select("range_id", "month_start", F.col("week_of_month").cast("int"), *cells,
                    F.greatest(overlap, F.lit(0)).cast("int").alias("in_range_days"))
