"""Administrators' requests compared with plain Python that applies them one by one."""

import datetime as dt
import os
import re
from zoneinfo import ZoneInfo

import pytest

from builders import table
from opslens.operators import requests as ops
from opslens.plans import requests as jobs
from opslens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _in_order(t, kind):
    rows = t.admin_requests.where(f"{kind} IS NOT NULL").orderBy("request_id").collect()
    return [r[kind] for r in rows]


def _ids(text):
    text = re.sub(r"\s", "", text or "")
    return [int(i) for i in text.split(",")] if text else None


def test_account_requests(spark, base):
    t = Tables(spark, base)
    users = {u.userid: [u.username, u.name, u.surname, u.roleid, sorted({g.usrgrpid for g in u.usrgrps})]
             for u in t.access_users.collect()}
    groups = {g.usrgrpid: (g.name, g.gui_access) for g in t.user_groups.collect()}
    access = {"sysdefault": 0, "internal": 1, "ldap": 2, "notfrontend": 3}
    for r in _in_order(t, "account"):
        listed = _ids(r.usrgrps)
        given = [r.username or None, r.name or None, r.surname or None, r.roleid, listed and sorted(set(listed))]
        if r.id is None:
            continue
        if r.entity == "usergroup" and r.action == "create":
            if r.id not in groups and r.username and (r.gui_access or "").lower() in access:
                groups[r.id] = (r.username, access[r.gui_access.lower()])
        elif r.entity == "user" and r.action == "create":
            if r.id not in users and r.username and r.roleid is not None and listed:
                users[r.id] = [given[0], given[1], given[2] or "", *given[3:]]
        elif r.entity == "user" and r.action == "update" and r.id in users:
            users[r.id] = [old if new is None else new for old, new in zip(users[r.id], given)]
        elif r.entity == "user" and r.action == "delete":
            users.pop(r.id, None)
    want = {("user", k, *v[:4], tuple(v[4]), None) for k, v in users.items()} | {
        ("usergroup", k, name, None, None, None, None, gui) for k, (name, gui) in groups.items()}
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r)
           for r in jobs.account_changes_apply(spark, base).collect()]
    assert set(got) == want and len(got) == len(want)


def test_maintenance_requests(spark, base):
    t = Tables(spark, base)
    zone = ZoneInfo("Europe/Moscow")
    fields = ["name", "maintenance_type", "active_since", "active_till", "hostids", "groupids"]
    state = {m.maintenanceid: {**{f: m[f] for f in fields}, "periods": [
        (p.start_date, p.period, p.timeperiod_type) for p in m.timeperiods]} for m in t.maintenances.collect()}
    for r in _in_order(t, "maintenance"):
        if r.maintenanceid not in state:
            continue
        kind = {"withdata": 0, "nodata": 1}[r.maintenance_type.lower()] if r.maintenance_type else None
        new = dict(name=(r.name or "")[:128] or None, maintenance_type=kind, active_since=r.active_since,
                   active_till=r.active_till, hostids=_ids(r.hostids), groupids=_ids(r.groupids))
        m = state[r.maintenanceid]
        m.update({k: v for k, v in new.items() if v is not None})
        if r.start_date and r.period:
            start = dt.datetime.strptime(r.start_date.strip(), "%d.%m.%Y %H:%M").replace(tzinfo=zone)
            seconds = 0
            for part in r.period.lower().split(";"):
                unit = re.fullmatch(r"\s*(\d+)([dhm])\s*", part)
                seconds += int(unit[1]) * dict(d=86400, h=3600, m=60)[unit[2]] if unit else 3600
            m["periods"] = (m["periods"] if r.keep_periods else []) + [(int(start.timestamp()), seconds, 0)]
    want = {k: (m["name"], m["maintenance_type"], m["active_since"], m["active_till"], sorted(set(m["hostids"])),
                sorted(set(m["groupids"])), sorted(m["periods"])) for k, m in state.items()}
    got = {r[0]: (*r[1:7], [tuple(p) for p in r.periods]) for r in jobs.maintenance_changes_apply(spark, base).collect()}
    assert got == want


def test_membership_requests(spark, base):
    t = Tables(spark, base)
    users = t.dashboard_users.collect()
    held = {("organization", o.org_id, u.user_id): o.role for u in users for o in u.orgs}
    held |= {("team", x.team_id, u.user_id): None for u in users for x in u.teams}
    roles = {r.lower(): r for r in ["Admin", "Editor", "Viewer"]}
    for r in _in_order(t, "membership"):
        target, action, role = r.target.lower(), r.action.lower(), roles.get((r.role or "").lower())
        in_org = target == "organization"
        found = {u.user_id for u in users if r.account is not None and r.account in (u.login, u.email)} \
            if in_org and action == "add" else {u.user_id for u in users if u.user_id == r.user_id}
        key = (target, r.target_id, *found)
        if len(found) != 1 or (in_org and action != "delete" and role is None):
            continue
        if action == "add" and key not in held or action == "update" and in_org and key in held:
            held[key] = role if in_org else None
        elif action == "delete":
            held.pop(key, None)
    got = jobs.dashboard_membership_changes(spark, base).collect()
    assert {tuple(r) for r in got} == {(*k, v) for k, v in held.items()} and len(got) == len(held)


def test_snapshots_keep_their_layout_and_rejects_have_reasons(spark, odd, tmp_path):
    t = Tables(spark, odd)
    written = {jobs.account_changes_apply: ["access_users", "user_groups"],
               jobs.maintenance_changes_apply: ["maintenances"],
               jobs.dashboard_membership_changes: ["dashboard_users"], jobs.dashboard_grants_replace: ["dashboards"]}
    for job, names in written.items():
        out = str(tmp_path / job.__name__)
        job(spark, odd, out_dir=out)
        for name in names:
            assert spark.read.parquet(f"{out}/{name}").dtypes == getattr(t, name).dtypes
        rejected = spark.read.parquet(f"{out}/rejected")
        assert rejected.count() > 0 and rejected.where("reason IS NULL").count() == 0


def test_a_removed_user_starts_afresh(spark):
    # Made-up accounts and requests for the test.
    users = table(spark, "access_users", [dict(userid=1, username="ann", name="Ann", surname="Lee", roleid=3,
                                               autologout="0", usrgrps=[dict(usrgrpid=5, name="ops")])])
    groups = table(spark, "user_groups", [dict(usrgrpid=5, name="ops", gui_access=0, users_status=0, debug_mode=0,
                                               users=[dict(userid=1, username="ann")])])
    ask = lambda n, action, **given: dict(request_id=n, account=dict.fromkeys(
        ["entity", "action", "id", "username", "name", "surname", "roleid", "usrgrps", "gui_access"]) | dict(
        entity="user", action=action, id=1, **given))
    asked = table(spark, "admin_requests", [
        ask(1, "create", username="x", roleid=1, usrgrps="5"), ask(2, "delete"), ask(3, "update", name="Lost"),
        ask(4, "create", username="bob", roleid=1, usrgrps="7 , 7"), ask(5, "update", usrgrps="x")])
    after, next_groups, rejected = ops.account_changes(users, groups, asked)
    assert [(u.username, u.name, u.surname, u.medias, [g.usrgrpid for g in u.usrgrps]) for u in after.collect()] == [
        ("bob", None, "", [], [7])]
    assert [g.users for g in next_groups.collect()] == [[]]
    assert sorted(r.request_id for r in rejected.collect()) == [1, 3, 5]
