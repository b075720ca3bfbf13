"""Bulk-change operators on hand-built snapshots and change tables."""

from builders import host, table
from opslens.functions.timefn import duration_seconds
from opslens.operators import changes as ch
from opslens.operators.dashboards import dashboard_permissions


def _requests(spark, rows):
    full = []
    for r in rows:
        base = dict(seq=None, host=None, ip=None, dns="", proxy_hostid=None, inventory_mode=None,
                    description=None, groupids="1", templateids=None, tags=None, macros=None,
                    use_agent=None, use_ip_agent=None, use_snmpv2=None, use_snmpv3=None,
                    use_ip_snmp=None, use_ipmi=None, use_ip_ipmi=None, snmp_community=None)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, ch.HOST_REQUESTS)


def test_onboarding_defaults_and_rejects(spark):
    # Made-up asset requests for the test, including a bad address.
    hosts = table(spark, "hosts", [host(1, "Existing", groups=[(1, "Ops")])])
    req = _requests(spark, [
        dict(seq=1, host="new1", ip="10.1.2.3", tags="url:http://a,env:prod",
             macros="{$A};1;first,{$B};2", inventory_mode="Auto"),
        dict(seq=2, host="bad-ip", ip="300.1.1.1"),
        dict(seq=3, host="snmp", ip="10.0.0.1", use_snmpv2=True, use_snmpv3=True),
        dict(seq=4, host="existing", ip="10.0.0.2"),
        dict(seq=5, host="nogroup", ip="10.0.0.3", groupids=""),
        dict(seq=6, host="both", ip="10.0.0.4", use_snmpv2=True, use_ipmi=True, use_ip_ipmi=True),
        dict(seq=7, host="lost", ip="10.0.0.5", groupids="1,77"),
        dict(seq=8, host="odd", ip="10.0.0.6", groupids="1", templateids="1")])
    new, rejects = ch.host_onboarding(req, hosts)
    rows = {r.host: r for r in new.collect()}
    assert set(rows) == {"new1", "both"}
    new1 = rows["new1"]
    assert [(i.type, i.port) for i in new1.interfaces] == [(1, "10050")]
    assert [(t.tag, t.value) for t in new1.tags] == [("url", "http://a"), ("env", "prod")]
    assert [(m.macro, m.value, m.description) for m in new1.macros] == [("{$A}", "1", "first"), ("{$B}", "2", "")]
    assert new1.inventory.inventory_mode == 1
    assert sorted((i.type, i.port, i.useip) for i in rows["both"].interfaces) == [(2, "161", 0), (3, "623", 1)]
    assert {r.seq: r.reason for r in rejects.collect()} == {
        2: "ip is not a dotted quad", 3: "SNMPv2 and SNMPv3 together", 4: "host name exists",
        5: "no host group", 7: "unknown host group", 8: "unknown template"}
    outcomes = {r.seq: r for r in ch.onboarding_outcomes(req, hosts).collect()}
    assert sorted(outcomes) == list(range(1, 9)) and outcomes[1].new_host == new1
    assert (outcomes[7].created, outcomes[7].reason, outcomes[7].new_host) == (False, "unknown host group", None)


def test_membership_changes(spark):
    edges = spark.createDataFrame([("team", "1", "a", "Member"), ("team", "1", "b", "Member"),
                                   ("org", "9", "a", "Viewer")],
                                  "kind STRING, container_id STRING, member_id STRING, role STRING")
    changes = spark.createDataFrame([
        (1, "remove", "team", "1", "b", None), (2, "add", "team", "1", "c", "Admin"),
        (3, "set_role", "org", "9", "a", "Editor"), (4, "set_role", "org", "9", "zz", "Admin"),
        (5, "add", "team", "1", "b", None), (6, "remove", "team", "1", "b", None)],
        "seq BIGINT, op STRING, kind STRING, container_id STRING, member_id STRING, role STRING")
    out, bad = ch.membership_apply(edges, changes)
    assert {tuple(r) for r in out.collect()} == {("team", "1", "a", "Member"), ("team", "1", "c", "Admin"),
                                                 ("org", "9", "a", "Editor")}
    assert [r.member_id for r in bad.collect()] == ["zz"]


def test_upsert_field_by_field(spark):
    snap = spark.createDataFrame([(1, "ann", "Ann", [1, 2]), (2, "bob", "Bob", [3])],
                                 "id BIGINT, login STRING, name STRING, groups ARRAY<BIGINT>")
    changes = spark.createDataFrame([
        (1, 1, None, "", [5]), (2, 1, "ANN", None, None), (3, 2, "", "Robert", None),
        (4, 3, "cid", None, None), (5, 1, "", "", None)],
        "seq BIGINT, id BIGINT, login STRING, name STRING, groups ARRAY<BIGINT>")
    out = {r.id: (r.login, r.name, r.groups) for r in
           ch.entity_upsert(snap, changes, "id", defaults={"name": "", "groups": None}).collect()}
    assert out == {1: ("ANN", "Ann", [5]), 2: ("bob", "Robert", [3]), 3: ("cid", "", None)}


def test_grant_specs_replace_whole_sets(spark):
    grants = spark.createDataFrame([(7, "hostgroup_right", "1", None, 3), (7, "tag_filter", "1", "a:b", None),
                                    (8, "hostgroup_right", "4", None, 2)],
                                   "owner_id BIGINT, kind STRING, target STRING, value STRING, level INT")
    specs = spark.createDataFrame([
        (1, 7, "hostgroup_right", "2:980,2:981,3:982", None, None),
        (2, 8, "hostgroup_right", "5, 6", 0, None),
        (3, 8, "tag_filter", "svc:web:5, 6", None, "env:"),
        (4, 9, "dashboard", "team:12,4", None, None)],
        "seq BIGINT, owner_id BIGINT, kind STRING, spec STRING, level INT, tag_value STRING")
    out = {tuple(r) for r in ch.grants_replace(grants, specs).collect()}
    assert out == {(7, "hostgroup_right", "980", None, 2), (7, "hostgroup_right", "981", None, 2),
                   (7, "hostgroup_right", "982", None, 3), (7, "tag_filter", "1", "a:b", None),
                   (8, "hostgroup_right", "5", None, 0), (8, "hostgroup_right", "6", None, 0),
                   (8, "tag_filter", "5", "svc:web", None), (8, "tag_filter", "6", "env:", None),
                   (9, "dashboard", "team:12", None, 4)}


def test_duration_text(spark):
    df = spark.createDataFrame([("1d;6h;30m",), ("90",), ("2h",), ("",)], "t STRING")
    assert [r.s for r in df.select(duration_seconds("t").alias("s")).collect()] == [109800, 3600, 7200, 0]


def test_action_references(spark):
    from opslens.operators.actions import action_references
    from opslens.sources.schemas import ACTIONS
    actions = spark.createDataFrame([
        (1, "a", 0, [("hostgroup", 5), ("trigger", 9)], [("usergroup", 7)]),
        (2, "b", 0, [("hostgroup", 6)], [("user", 5), ("usergroup", 7)])], ACTIONS)
    refs = spark.createDataFrame([(10, "hostgroup", 5), (11, "usergroup", 7), (12, "user", 5),
                                  (12, "hostgroup", 6), (13, "script", 1)],
                                 "request_id BIGINT, kind STRING, id BIGINT")
    rows = {(r.request_id, r.actionid, r.found_in) for r in action_references(actions, refs).collect()}
    assert rows == {(10, 1, "condition"), (11, 1, "operation"), (11, 2, "operation"), (12, 2, "both")}


def test_dashboard_permissions(spark):
    # Made-up dashboards and grants for the test.
    grant = lambda kind, principal, permission: dict(kind=kind, principal=principal, permission=permission)
    boards = table(spark, "dashboards", [
        dict(dashboard_id=1, title="Ops", is_folder=True, grants=[grant("role", "Editor", 2)]),
        dict(dashboard_id=2, title="Board", is_folder=False, folder_id=1, grants=[
            grant("team", "7", 1), grant("user", "ann", 4), grant("role", "Viewer", 1), grant("team", "5", 2)]),
        dict(dashboard_id=3, title="Loose", is_folder=False)])
    rows = {r.dashboard_id: r for r in dashboard_permissions(boards).collect()}
    assert rows[2].folder_title == "Ops" and rows[2].team_grants == ["5:Editor", "7:View"]
    assert rows[2].user_grants == ["ann:Admin"] and rows[1].role_grants == ["Editor:Editor"]
    assert rows[3].team_grants == [] and rows[3].folder_title is None


def test_entity_delete_drops_bridge_rows(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "userid BIGINT, username STRING")
    members = spark.createDataFrame([(10, 1), (10, 2), (11, 3)], "usrgrpid BIGINT, userid BIGINT")
    media = spark.createDataFrame([(100, 2), (101, 3)], "mediaid BIGINT, owner BIGINT")
    ids = spark.createDataFrame([(2,), (99,), (None,)], "id BIGINT")
    nxt, kids = ch.entity_delete(users, "userid", ids, {"members": (members, "userid"), "media": (media, "owner")})
    assert sorted(r.userid for r in nxt.collect()) == [1, 3]
    assert sorted(tuple(r) for r in kids["members"].collect()) == [(10, 1), (11, 3)]
    assert [r.mediaid for r in kids["media"].collect()] == [101]


def test_onboarded_hosts_carry_group_and_template_names(spark):
    # Made-up asset request for the test.
    hosts = table(spark, "hosts", [host(1, "a", groups=[(5, "Ops")]), host(9, "Linux", status=3)])
    new, rejects = ch.host_onboarding(_requests(spark, [
        dict(seq=1, host="new", ip="10.0.0.1", groupids="5, 5", templateids="9"),
        dict(seq=2, host="newer", ip="10.0.0.1", groupids="5, 6", templateids="9")]), hosts)
    row, = new.collect()
    assert [r.host for r in rejects.collect()] == ["newer"]
    assert [tuple(g) for g in row.groups] == [(5, "Ops")]
    assert [tuple(t) for t in row.parent_templates] == [(9, "Linux")]


def test_inserted_rows_have_empty_arrays(spark):
    users = table(spark, "access_users", [dict(userid=1, username="ann", surname="", roleid=1, autologout="0")])
    changes = spark.createDataFrame([(1, 2, "bob")], "seq BIGINT, userid BIGINT, username STRING")
    rows = {r.userid: r for r in ch.entity_upsert(users, changes, "userid").collect()}
    assert rows[2].username == "bob" and rows[2].medias == [] and rows[2].name is None and rows[1].username == "ann"
