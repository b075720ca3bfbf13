"""Jobs without an SQL statement, checked against plain-Python versions of their rules."""

import datetime as dt
import json
import random
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

from builders import table
from opslens.operators import alerts as al
from opslens.operators import planned_work as pw
from opslens.sources import landed
from opslens.sources.tables import Tables

TZ = "Europe/Moscow"
AS_OF = 1767225600

DATE = re.compile(r"^\d{1,2}\.\d{1,2}\.\d{4}")
TIME = re.compile(r"\d{1,2}:\d{2}")


def _date(tok):
    d, m, y = (int(x) for x in tok.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _wall(day, tm):
    if day is None or tm is None:
        return None
    h, mi = (int(x) for x in tm.split(":"))
    if h > 23 or mi > 59:
        return None
    local = dt.datetime(day.year, day.month, day.day, h, mi, tzinfo=ZoneInfo(TZ))
    return int(local.timestamp())


def window(text):
    """The schedule rule table, written directly from its definition."""
    pieces = re.split(r"<br>|[\s\-()]", text or "")
    dates, times = [], []
    for p in pieces:
        if DATE.match(p):
            dates.append(DATE.match(p).group(0))
        elif TIME.search(p):
            times.append(TIME.search(p).group(0))
    if not dates or not times:
        return None
    n = len(dates) + len(times)
    d = lambda i: dates[i] if i < len(dates) else None
    t = lambda i: times[i] if i < len(times) else None
    today = dt.datetime.fromtimestamp(AS_OF, ZoneInfo(TZ)).date()
    d0 = _date(dates[0])
    past = d0 is not None and d0 < today
    padded = sum(1 for x in dates if re.match(r"^\d{2}\.\d{2}\.\d{4}", x))
    if past and n <= 6:
        sd, st, ed, et = d(1), t(2), d(1), t(3)
    elif past and n > 6:
        sd, st, ed, et = d(2), t(2), d(3), t(3)
    elif n >= 8:
        sd, st, ed, et = d(0), t(0), d(1), t(1)
    elif n <= 4 and padded >= 2:
        sd, st, ed, et = d(0), t(0), d(1), t(1)
    else:
        sd, st, ed, et = d(0), t(0), d(0), t(1)
    if None in (sd, st, ed, et):
        return None
    sday, eday = _date(sd), _date(ed)
    if et == "24:00" or (et == "00:00" and sday is not None and sday == eday):
        et = "23:59"
    s, e = _wall(sday, st), _wall(eday, et)
    if s is None or e is None or e <= s:
        return None
    return s, e, (e - s) // 60


def _random_schedule(rng):
    def date():
        d, m = rng.randint(1, 31), rng.randint(1, 12)
        fmt = rng.choice(["{d}.{m}.{y}", "{d:02d}.{m:02d}.{y}"])
        return fmt.format(d=d, m=m, y=rng.choice([2025, 2026]))

    def time():
        return rng.choice(["{h}:{mi:02d}", "{h:02d}:{mi:02d}"]).format(h=rng.randint(0, 24), mi=rng.choice([0, 30, 59]))

    parts = []
    for _ in range(rng.randint(0, 9)):
        parts.append(rng.choice([date, time, lambda: rng.choice(["с", "по", "резерв", "(", ")", "<br>", "-", "Работы."])])())
    seps = [" ", "<br>", "-", " (", ") ", ", "]
    return "".join(p + rng.choice(seps) for p in parts)


def test_schedule_windows_match_the_rules(spark):
    rng = random.Random(11)
    texts = [_random_schedule(rng) for _ in range(400)]
    texts += ["05.01.2026 с 18:00 по 24:00", "5.1.2026 00:00-00:00", "31.12.2025 23:00 01.01.2026 00:00",
              "05.01.2026-06.01.2026 с 19:30 по 19:00 (резерв 09.01.2026 19:30 - 14.01.2026 17:00)"]
    work = table(spark, "work_orders", [dict(work_id=i, source_file="f", row_number="1", plan_name="p",
                                             item_text=t, executor="x") for i, t in enumerate(texts)])
    ok, rejected = pw.planned_work_windows(work, AS_OF, TZ)
    got = {r.work_id: (r.start_date, r.end_date, r.minutes) for r in ok.collect()}
    want = {i: w for i, t in enumerate(texts) if (w := window(t)) is not None}
    assert got == want
    assert {r.work_id for r in rejected.collect()} == set(range(len(texts))) - set(want)


def _ldif_edges(files):
    groups, users = {}, []
    for f in files:
        if not f.path.endswith(".ldif"):
            continue
        for rec in re.split(r"\r?\n[ \t]*\r?\n", f.content):
            attrs = defaultdict(list)
            for line in rec.splitlines():
                m = re.match(r"^([A-Za-z]+):[ \t]*(.*?)[ \t]*$", line)
                if m:
                    attrs[m.group(1).lower()].append(m.group(2))
            dn = (attrs.get("dn") or [""])[0]
            if any(c.lower() == "group" for c in attrs.get("objectclass", [])):
                cn = re.search(r"(?i)CN=([^,]+)", dn)
                if cn:
                    groups[dn.lower()] = cn.group(1)
            elif (attrs.get("samaccountname") or [""])[0]:
                user = re.sub(r"\s", "", attrs["samaccountname"][0])
                users.extend((user, v.lower()) for v in attrs.get("memberof", []) if v)
    edges = {(groups[ldn], u) for u, ldn in users if ldn in groups}
    with_members = {g for g, _ in edges}
    return edges | {(g, None) for g in groups.values() if g not in with_members}


def test_directory_membership_matches_python_parser(spark, sf001, odd):
    for base in (sf001, odd):
        files = Tables(spark, base).landed_files
        got = {(r.group, r.user) for r in landed.directory_membership(landed.ldif_records(files)).collect()}
        assert got == _ldif_edges(files.collect())


def _flatten(doc):
    rows = []
    for t in doc.get("monitoring_export", {}).get("templates", []) or []:
        for ip, it in enumerate(t.get("items") or []):
            trig = it.get("triggers") or [None]
            for tp, tr in enumerate(trig):
                params = it.get("params")
                rows.append((t.get("name"), ip, tp if tr is not None else None, it.get("name"),
                             params.replace("\n", "") if params is not None else None,
                             (it.get("master_item") or {}).get("key"),
                             tr.get("name") if tr else None, tr.get("priority") if tr else None))
    return rows


def _subject(env):
    alerts = env.get("alerts") or []
    group = env.get("groupLabels") or {}
    common = env.get("commonLabels") or {}
    firing = sum(1 for a in alerts if a.get("status") == "firing")
    prefix = f"[ 🔥FIRING:{firing} ]" if env.get("status") == "firing" else "[💧RESOLVED]"
    values = " ".join(group[k] for k in sorted(group))
    extra = {k: v for k, v in common.items() if k not in group}
    tail = ""
    if len(common.get("alertname") or "") > len(group.get("alertname") or ""):
        tail = "(" + " ".join(extra[k] for k in sorted(extra)) + ")"
    return (prefix + " " + values + " " + tail).rstrip(), len(alerts), firing


def test_group_summary_matches_python(spark, sf001):
    msgs = Tables(spark, sf001).landed_messages
    want = {}
    for m in msgs.collect():
        if not m.path.startswith("/api/"):
            continue
        try:
            env = json.loads(m.body)
        except ValueError:
            continue
        if isinstance(env, dict):
            want[m.message_id] = _subject(env)
    env, _ = al.alert_envelopes(msgs)
    got = {r.message_id: (r.subject, r.total, r.firing) for r in al.alert_group_summary(env).collect()}
    assert got == want


def _reconcile(desired, groups, users, holding="Disabled"):
    """Directory reconciliation steps as plain set operations over lower-cased names."""
    dgroups = {g.lower(): g for g, _ in sorted(desired, key=lambda x: x[0])}
    spell = {}
    for g, _ in desired:
        spell[g.lower()] = min(spell.get(g.lower(), g), g)
    dusers = defaultdict(set)
    uspell = {}
    for g, u in desired:
        if u is not None:
            dusers[u.lower()].add(g.lower())
            uspell[u.lower()] = min(uspell.get(u.lower(), u), u)
    existing_groups = {r.name.lower() for r in groups}
    existing_users = {r.username.lower(): r for r in users}
    create_groups = {spell[g] for g in dgroups if g not in existing_groups}
    create_users = {uspell[u]: sorted(spell[g] for g in gs)
                    for u, gs in dusers.items() if u not in existing_users}
    current = defaultdict(set)
    listed = {}
    for r in groups:
        for m in r.users or []:
            current[m.userid].add(r.name.lower())
            listed.setdefault(m.userid, set()).add(m.username)
    managed = set(dgroups)
    drift = {}
    for u, wanted in dusers.items():
        if u not in existing_users:
            continue
        uid = existing_users[u].userid
        cur = current.get(uid, set())
        if not (cur & managed) and holding.lower() not in cur:
            drift[uid] = 1
        elif cur != wanted:
            drift[uid] = 2
    shared = managed & {r.name.lower() for r in groups}
    disable = set()
    for r in groups:
        if r.name.lower() in shared:
            for m in r.users or []:
                if m.username is not None and m.username.lower() not in dusers:
                    disable.add(m.userid)
    return create_groups, create_users, drift, disable


def test_directory_reconciliation_matches_python(spark, sf001, odd):
    from opslens.operators import directory as d
    for base in (sf001, odd):
        t = Tables(spark, base)
        desired_df = landed.directory_membership(landed.ldif_records(t.landed_files))
        desired = [(r.group, r.user) for r in desired_df.collect()]
        groups, users = t.user_groups.collect(), t.access_users.collect()
        cg, cu, drift, disable = _reconcile(desired, groups, users)
        current = d.current_memberships(t.user_groups)
        assert {r.name for r in d.groups_to_create(desired_df, t.user_groups, 2).collect()} == cg
        assert {r.username: r.groups for r in d.users_to_create(desired_df, t.access_users, 1).collect()} == cu
        assert {r.userid: r.step for r in d.membership_drift(desired_df, current, t.access_users).collect()} == drift
        assert {r.userid for r in d.users_to_disable(desired_df, current).collect()} == disable


def _digest(env):
    status = env.get("status")
    alerts = env.get("alerts") or []

    def entry(kind, a, starts, ends, notes):
        labels, ann = a.get("labels") or {}, a.get("annotations") or {}
        return (kind, labels.get("alertname"), labels.get("instance"),
                a.get("startsAt") if starts else None, a.get("endsAt") if ends else None,
                ann.get("summary") if notes else None, ann.get("description") if notes else None)

    if status == "firing":
        return ([entry("firing", a, True, False, True) for a in alerts if a.get("status") == "firing"]
                + [entry("resolved", a, True, True, False) for a in alerts if a.get("status") == "resolved"])
    if status == "resolved":
        return [entry("resolved", a, False, True, True) for a in alerts if a.get("status") == "resolved"]
    return []


def test_digests_match_python(spark, sf001, odd):
    for base in (sf001, odd):
        msgs = Tables(spark, base).landed_messages
        want = {}
        for m in msgs.collect():
            if m.path.startswith("/api/"):
                try:
                    env = json.loads(m.body)
                except ValueError:
                    continue
                if isinstance(env, dict):
                    want[m.message_id] = [tuple(e) for e in _digest(env)]
        env, _ = al.alert_envelopes(msgs)
        got = {r.message_id: [tuple(e) for e in r.entries] for r in al.alert_digests(env).collect()}
        assert got == want


def _annotate(text, macros):
    if text is None:
        return None
    values = {}
    for m in sorted(macros, key=lambda m: ":" in (m.get("macro") or "")):
        name = re.match(r"^\{\$([^:}]*)", m.get("macro") or "")
        if name:
            values.setdefault(name.group(1), m.get("value"))

    def sub(match):
        tok = match.group(0)
        name = re.match(r"^\{\$([^:}]*)", tok).group(1)
        if "." in name and name in values:
            return "{$" + name + " = " + (values[name] or "") + tok[len(name) + 2:]
        return tok
    return re.sub(r"\{\$[^}]*\}", sub, text)


def _age(later, earlier):
    """Field-wise calendar interval with day, month and year borrowing, negated when reversed."""
    sign = 1
    if later < earlier:
        later, earlier, sign = earlier, later, -1
    tod = lambda t: t.hour * 3600 + t.minute * 60 + t.second
    secs = tod(later) - tod(earlier)
    day_borrow = 1 if secs < 0 else 0
    secs += day_borrow * 86400
    days = later.day - earlier.day - day_borrow
    month_len = ((earlier.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)).day
    month_borrow = 1 if days < 0 else 0
    days += month_borrow * month_len
    months = later.month - earlier.month - month_borrow
    year_borrow = 1 if months < 0 else 0
    months += year_borrow * 12
    years = later.year - earlier.year - year_borrow
    return tuple(sign * x for x in (years, months, days, secs // 3600, secs % 3600 // 60, secs % 60))


def test_calendar_age_matches_python(spark):
    from pyspark.sql import functions as F
    from opslens.functions.timefn import calendar_age
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    pairs = [(base + dt.timedelta(seconds=rng.randint(0, 3 * 365 * 86400)),
              base + dt.timedelta(seconds=rng.randint(0, 3 * 365 * 86400))) for _ in range(3000)]
    pairs += [(dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 1, 31, 12, 0)),
              (dt.datetime(2026, 1, 2, 3, 0), dt.datetime(2026, 1, 1, 3, 0))]
    df = spark.createDataFrame(pairs, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    got = [tuple(r.x) for r in df.select(calendar_age(F.col("a"), F.col("b")).alias("x")).collect()]
    assert got == [_age(a, b) for a, b in pairs]
