"""Hand-computed cases of the maintenance board, planned-work windows and calendar ranges."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from builders import table
from opslens.operators import maintenance as mops
from opslens.operators import planned_work as pw
from opslens.sources.tables import Tables

TZ = "Europe/Moscow"


def msk(y, m, d, h=12, mi=0):
    return int(dt.datetime(y, m, d, h, mi, tzinfo=ZoneInfo(TZ)).timestamp())


def _maint(spark, periods, description=""):
    return table(spark, "maintenances", [dict(
        maintenanceid=1, name="m", description=description, maintenance_type=0, active_since=0,
        active_till=0, tags_evaltype=0,
        timeperiods=[dict(timeperiodid=i + 1, timeperiod_type=0, start_date=s, period=p, every=1,
                          month=0, dayofweek=0, day=0, start_time=0)
                     for i, (s, p) in enumerate(periods)])])


def test_board_keeps_windows_ended_less_than_ten_minutes_ago(spark):
    as_of = 10_000_000
    m = _maint(spark, [(as_of - 599 - 100, 100), (as_of - 600 - 100, 100)])
    rows = mops.maintenance_board(m, as_of, TZ).collect()
    assert [r.timeperiodid for r in rows] == [1]


def test_board_percentage_true_and_legacy(spark):
    as_of = msk(2026, 1, 10, 12)
    m = _maint(spark, [(as_of - 86400, 2 * 86400)])
    assert mops.maintenance_board(m, as_of, TZ).collect()[0].pct_left == 50.0
    legacy = mops.maintenance_board(m, as_of, TZ, legacy=True).collect()[0]
    assert round(legacy.pct_left, 2) == 39.58
    assert legacy.band == "green"


def test_board_short_period_has_no_percentage(spark):
    as_of = 10_000_000
    rows = mops.maintenance_board(_maint(spark, [(as_of - 10, 30)]), as_of, TZ).collect()
    assert rows[0].pct_left is None and rows[0].band is None


def test_board_horizon_true_and_legacy(spark):
    as_of = msk(2026, 1, 1, 0)
    year_and_four_days = msk(2027, 1, 5, 0)
    m = _maint(spark, [(year_and_four_days, 3600), (as_of + 15 * 86400, 3600)])
    assert mops.maintenance_board(m, as_of, TZ).count() == 0
    legacy = [r.timeperiodid for r in mops.maintenance_board(m, as_of, TZ, legacy=True).collect()]
    assert legacy == [1]


def _windows(spark, texts, as_of):
    work = table(spark, "work_orders", [dict(work_id=i, source_file="f", row_number=str(i),
                                             plan_name="plan", item_text=t, executor="x")
                                        for i, t in enumerate(texts)])
    ok, rejected = pw.planned_work_windows(work, as_of, TZ)
    return ({r.work_id: r.minutes for r in ok.collect()},
            {r.work_id: r.reason for r in rejected.collect()})


def test_schedule_rules(spark):
    """One made-up schedule for each rule, then one with no-break spaces."""
    two_spans = "02.03.2026 08:00 - 03.03.2026 09:00 (05.03.2026 20:00 - 06.03.2026 02:00)"
    cases = [("07.02.2026 10:00-11:00<br>09.02.2026 13:00-15:30", msk(2026, 2, 8), 150),
             (two_spans, msk(2026, 3, 4), 360), (two_spans, msk(2026, 3, 1), 1500),
             ("11.04.2026 22:00 12.04.2026 01:15", msk(2026, 4, 1), 195),
             ("5.5.2026 06:00-06:45", msk(2026, 5, 1), 45),
             ("5.5.2026\u00a006:00\u00a006:45", msk(2026, 5, 1), 45)]
    assert [_windows(spark, [text], as_of)[0].get(0) for text, as_of, _ in cases] == [m for _, _, m in cases]


def test_schedule_end_of_day_and_overnight(spark):
    ok, rejected = _windows(spark, ["05.01.2026 с 18:00 по 24:00", "05.01.2026 с 22:00 по 02:00",
                                    "Дата уточняется", "5.1.2026 только дата"],
                            msk(2026, 1, 1))
    assert ok == {0: 359}
    assert set(rejected) == {1, 2, 3}
    assert rejected[1] == "end not after start"


def test_scan_compares_dates_not_text(spark):
    work = table(spark, "work_orders", [
        dict(work_id=1, plan_name="a", item_text="x", work_start="1.10.2025 10:00", executor="e"),
        dict(work_id=2, plan_name="b", item_text="x", work_start="31.10.2025 10:00", executor="e"),
        dict(work_id=3, plan_name="  ", item_text="--", work_start="01.10.2025", executor="e"),
        dict(work_id=4, plan_name="c", item_text="x", work_start="вчера", executor="e"),
        dict(work_id=1, plan_name="a", item_text="x", work_start="1.10.2025 10:00", executor="e")])
    kept, dropped = pw.planned_work_scan(work, "2025-10-01")
    assert [r.work_id for r in kept.collect()] == [1]
    assert [r.work_id for r in dropped.collect()] == [4]


def test_annotations_require_whole_tag(spark):
    # Made-up description with a contact address for the test.
    m = _maint(spark, [], description="п/п 12\nlog/archive\nops@example.ru\n Ответственный:  team 7 ")
    row = mops.maintenance_annotations(m, "Ответственный").collect()[0]
    assert row.item_numbers == ["12"]
    assert row.mails == "ops@example.ru"
    assert row.marker_lines == ["Ответственный:team7"]


def _ranges(spark, pairs):
    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(b), dt.date.fromisoformat(f)) for i, (b, f) in enumerate(pairs)],
        "range_id BIGINT, begin_day DATE, finish_day DATE")


def test_month_segments_and_reversed_ranges(spark):
    r = _ranges(spark, [("2023-07-25", "2023-08-07"), ("2023-08-07", "2023-07-25")])
    segs = [(s.range_id, s.seg_begin.isoformat(), s.seg_end.isoformat(), s.days)
            for s in mops.range_month_segments(r).orderBy("range_id", "month_start").collect()]
    assert segs == [(0, "2023-07-25", "2023-07-31", 7), (0, "2023-08-01", "2023-08-07", 7)]
    assert [x.range_id for x in mops.valid_ranges(r)[1].collect()] == [1]


def test_week_of_month_when_month_starts_on_sunday(spark):
    r = _ranges(spark, [("2023-10-01", "2023-10-31")])
    days = {d.day.day: (d.weekday, d.week_of_month) for d in mops.range_calendar_days(r).collect()}
    assert days[1] == (7, 1) and days[2] == (1, 2) and days[31] == (2, 6)


def test_segments_tile_every_range(spark, sf001):
    ranges = mops.period_ranges(Tables(spark, sf001).maintenances, TZ)
    ok, _ = mops.valid_ranges(ranges)
    total = mops.range_month_segments(ok).groupBy("range_id").agg(F.sum("days").alias("d"))
    span = ok.select("range_id", (F.datediff("finish_day", "begin_day") + 1).alias("d"))
    assert total.exceptAll(span).count() == 0 and span.exceptAll(total).count() == 0


def test_week_grid_matches_calendar_days(spark, sf001):
    ranges = mops.period_ranges(Tables(spark, sf001).maintenances, TZ)
    days = mops.range_calendar_days(ranges)
    names = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    pivot = days.groupBy("range_id", "month_start", "week_of_month").agg(
        *[F.max(F.when(F.col("weekday") == i + 1, F.dayofmonth("day"))).alias(n)
          for i, n in enumerate(names)],
        F.count(F.when(F.col("in_range"), 1)).cast("int").alias("in_range_days"))
    grid = mops.range_week_grid(ranges)
    assert sorted(grid.collect()) == sorted(pivot.select(grid.columns).collect())


@pytest.mark.parametrize("legacy", [False, True])
def test_board_runs_on_odd_rows(spark, odd, legacy):
    mops.maintenance_board(Tables(spark, odd).maintenances, msk(2026, 1, 1, 3), TZ, legacy).collect()


def test_uncovered_planned_work(spark):
    from builders import host
    hosts = table(spark, "hosts", [host(1, "a", groups=[(7, "G")]), host(2, "b"), host(3, "c")])
    m = table(spark, "maintenances", [
        dict(maintenanceid=1, name="m", description="", maintenance_type=0, active_since=0, active_till=0,
             tags_evaltype=0, hostids=[2], groupids=[7],
             timeperiods=[dict(timeperiodid=1, timeperiod_type=0, start_date=100, period=100, every=1,
                               month=0, dayofweek=0, day=0, start_time=0)])])
    windows = spark.createDataFrame([(1, 120, 200), (2, 150, 250)], "work_id BIGINT, start_date BIGINT, end_date BIGINT")
    targets = spark.createDataFrame([(1, [1, 2, 3]), (2, [1])], "work_id BIGINT, hostids ARRAY<BIGINT>")
    rows = {(r.work_id, r.hostid) for r in pw.planned_work_uncovered(windows, targets, m, hosts).collect()}
    assert rows == {(1, 3), (2, 1)}


def test_planned_work_csv_round_trip(spark, tmp_path):
    from opslens.sources.planned_work import read_planned_work_csv
    # Made-up planned-work exports for the test: one with the optional host column,
    # a quoted cell holding ';' and a line break, and a repeated row.
    (tmp_path / "a.csv").write_text(
        'Наименование ПГ;Наименование пункта ПГ;Время начала работ;host\n'
        'ПГ-1;"05.01.2026 с 10:00; по 12:00\nрезерв";05.01.2026 10:00;web1\n'
        'ПГ-1;"05.01.2026 с 10:00; по 12:00\nрезерв";05.01.2026 10:00;web1\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(
        'Наименование ПГ;Наименование пункта ПГ;Время начала работ\nПГ-2;6.1.2026 9:00-10:00;6.1.2026 9:00\n',
        encoding="utf-8")
    orders = read_planned_work_csv(spark, str(tmp_path))
    rows = orders.collect()
    assert sorted((r.source_file, r.plan_name, r.host) for r in rows) == [
        ("a.csv", "ПГ-1", "web1"), ("a.csv", "ПГ-1", "web1"), ("b.csv", "ПГ-2", None)]
    assert len({r.work_id for r in rows}) == 2
    a = [r for r in rows if r.source_file == "a.csv"][0]
    assert a.item_text == "05.01.2026 с 10:00; по 12:00\nрезерв"
    kept, _ = pw.planned_work_scan(orders, "2026-01-05")
    assert [r.plan_name for r in kept.collect()] == ["ПГ-1"]


def _maintenances(spark, rows):
    return table(spark, "maintenances", [dict(
        maintenanceid=mid, name=name, description="", maintenance_type=0, active_since=0,
        active_till=till, tags_evaltype=0, hostids=hosts, groupids=[],
        timeperiods=[dict(timeperiodid=10 * mid + i, timeperiod_type=0, start_date=s, period=p, every=1,
                          month=0, dayofweek=0, day=0, start_time=0) for i, (s, p) in enumerate(periods)])
        for mid, name, hosts, periods, till in rows])


def test_change_plan_actions(spark):
    maint = _maintenances(spark, [(1, "ПГ-1 Patch", [5], [(1000, 600)], 5000),
                                  (2, "ПГ-2 Dup", [], [], 0), (3, "ПГ-2 Dup", [], [], 0),
                                  (4, "ПГ-4 Move", [7], [(50, 10)], 100)])
    orders = table(spark, "work_orders", [
        dict(work_id=1, plan_name="ПГ-1 Patch", item_text="x", executor="e", description="a; b\nc"),
        dict(work_id=2, plan_name="ПГ-2 Dup", item_text="x", executor="e"),
        dict(work_id=3, plan_name="ПГ-3 New", item_text="x", executor="e", description="one;;two"),
        dict(work_id=4, plan_name="ПГ-4 Move", item_text="x", executor="e")])
    windows = spark.createDataFrame([(1, 1000, 1600), (2, 10, 20), (3, 100, 200), (4, 300, 400)],
                                    "work_id BIGINT, start_date BIGINT, end_date BIGINT")
    targets = spark.createDataFrame([(1, [], [9]), (2, [], []), (3, [8], [9]), (4, [], [])],
                                    "work_id BIGINT, hostids ARRAY<BIGINT>, groupids ARRAY<BIGINT>")
    matches = spark.createDataFrame([(1, 1), (2, 2), (2, 3), (4, 4)], "work_id BIGINT, maintenanceid BIGINT")
    plan = {r.work_id: r for r in pw.planned_work_change_plan(orders, windows, targets, matches, maint).collect()}
    assert {k: r.action for k, r in plan.items()} == {1: "noUpdate", 2: "ambiguous", 3: "create", 4: "update"}
    assert plan[4].hostids == [7] and plan[4].groupids == [] and plan[4].maintenance_type is None
    assert plan[3].hostids == [8] and plan[3].groupids == [9] and plan[3].maintenance_type == 0
    assert plan[3].description == "ПГ-3 New\n\none\ntwo" and plan[1].description is None
    assert plan[2].maintenanceid is None and plan[4].maintenanceid == 4


def test_apply_plan_appends_creates_once_and_is_idempotent(spark):
    maint = _maintenances(spark, [(4, "ПГ-4 Move", [7], [(50, 10)], 100)])
    plan = spark.createDataFrame([
        (1, "create", None, "ПГ-3 New", 100, 100, [8], [9], 0, "d"),
        (2, "create", None, "ПГ-3 New", 500, 60, [], [9], 0, "d"),
        (3, "create", None, "ПГ-5 Empty", 100, 100, [], [], 0, "d"),
        (4, "update", 4, "ПГ-4 Move", 300, 100, [11], [], None, None),
        (5, "noUpdate", 4, "ПГ-4 Move", 50, 10, [7], [], None, None)],
        "work_id BIGINT, action STRING, maintenanceid BIGINT, name STRING, start_date BIGINT, period BIGINT, "
        "hostids ARRAY<BIGINT>, groupids ARRAY<BIGINT>, maintenance_type INT, description STRING")
    nxt, rejected = pw.maintenance_apply(maint, plan)
    rows = {r.name: r for r in nxt.collect()}
    assert set(rows) == {"ПГ-4 Move", "ПГ-3 New"}
    moved = rows["ПГ-4 Move"]
    assert [(p.start_date, p.period) for p in moved.timeperiods] == [(50, 10), (300, 100)]
    assert moved.hostids == [11] and moved.active_till == 400
    new = rows["ПГ-3 New"]
    assert sorted((p.start_date, p.period) for p in new.timeperiods) == [(100, 100), (500, 60)]
    assert new.hostids == [8] and new.groupids == [9]
    assert [r.work_id for r in rejected.collect()] == [3]
    again, _ = pw.maintenance_apply(nxt, plan.filter("action = 'update'"))
    assert [(p.start_date, p.period) for p in {r.name: r for r in again.collect()}["ПГ-4 Move"].timeperiods] == \
        [(50, 10), (300, 100)]


def test_only_periods_that_reach_further_stay(spark):
    periods = spark.createDataFrame([(1, 0, 10), (1, 0, 5), (1, 2, 10), (1, 3, 12), (1, 20, 30), (2, 2, 9), (2, 2, 9)],
                                    "target int, m_start int, m_end int")
    assert sorted(map(tuple, pw.outer_periods(periods, ["target"]).collect())) == [
        (1, 0, 10), (1, 3, 12), (1, 20, 30), (2, 2, 9)]
