"""Directory reconciliation on a hand-built directory and access snapshot."""

from pyspark.sql import functions as F

from builders import table
from opslens.operators import directory as d
from opslens.plans import directory as jobs
from opslens.sources import landed
from opslens.sources.tables import Tables

# Made-up directory dump for the test: two groups (one empty), users with
# mixed-case memberOf values and a padded account name.
LDIF = """dn: CN=G1,OU=Groups,DC=corp,DC=example
objectClass: top
objectClass: group
cn: G1

dn: CN=g2,OU=Groups,DC=corp,DC=example
objectClass: group

dn: CN=User A,OU=Users,DC=corp,DC=example
objectClass: user
sAMAccountName: a
memberOf: cn=g1,ou=groups,dc=corp,dc=example

dn: CN=User B,OU=Users,DC=corp,DC=example
objectClass: user
sAMAccountName:  b 
memberOf: CN=G1,OU=Groups,DC=corp,DC=example
memberOf: CN=Elsewhere,DC=corp,DC=example
"""


def _desired(spark):
    files = table(spark, "landed_files", [dict(file_id=1, path="/dumps/d.ldif", content=LDIF)])
    return landed.directory_membership(landed.ldif_records(files))


def _snapshot(spark):
    groups = table(spark, "user_groups", [
        dict(usrgrpid=1, name="G1", gui_access=0, users_status=0, debug_mode=0,
             users=[dict(userid=10, username="a"), dict(userid=30, username="c")]),
        dict(usrgrpid=2, name="local", gui_access=0, users_status=0, debug_mode=0,
             users=[dict(userid=10, username="a")]),
        dict(usrgrpid=3, name="Disabled", gui_access=0, users_status=1, debug_mode=0, users=[])])
    users = table(spark, "access_users", [
        dict(userid=10, username="A", surname="", roleid=1, autologout="0"),
        dict(userid=30, username="c", surname="", roleid=1, autologout="0")])
    return groups, users


def test_ldif_membership(spark):
    rows = {(r.group, r.user) for r in _desired(spark).collect()}
    assert rows == {("G1", "a"), ("G1", "b"), ("g2", None)}


def test_plan_of_the_worked_example(spark):
    desired = _desired(spark)
    groups, users = _snapshot(spark)
    current = d.current_memberships(groups)
    assert [r.name for r in d.groups_to_create(desired, groups, 2).collect()] == ["g2"]
    assert [(r.username, r.groups) for r in d.users_to_create(desired, users, 1).collect()] == [("b", ["G1"])]
    drift = d.membership_drift(desired, current, users).collect()
    assert [(r.userid, r.step, r.added, r.removed) for r in drift] == [(10, 2, [], ["local"])]
    assert [(r.userid, r.new_group) for r in d.users_to_disable(desired, current).collect()] == [(30, "Disabled")]


def test_apply_then_plan_again_is_empty(spark):
    desired = _desired(spark)
    groups, users = _snapshot(spark)
    current = d.current_memberships(groups)
    cg, cu = d.groups_to_create(desired, groups, 2), d.users_to_create(desired, users, 1)
    dr, ds = d.membership_drift(desired, current, users), d.users_to_disable(desired, current)
    result = d.apply_sync(current, groups, users, cg, cu, dr, ds).collect()
    assert {(r.group, r.username) for r in result} == {("G1", "A"), ("G1", "b"), ("Disabled", "c")}

    ids = {"A": 10, "c": 30, "b": 40}
    names = sorted({r.group for r in result} | {"local", "g2"})
    new_groups = table(spark, "user_groups", [
        dict(usrgrpid=i, name=g, gui_access=0, users_status=0, debug_mode=0,
             users=[dict(userid=ids[r.username], username=r.username) for r in result if r.group == g])
        for i, g in enumerate(names)])
    new_users = table(spark, "access_users", [
        dict(userid=v, username=k, surname="", roleid=1, autologout="0") for k, v in ids.items()])
    again = d.current_memberships(new_groups)
    log = d.sync_change_log(d.groups_to_create(desired, new_groups, 2),
                            d.users_to_create(desired, new_users, 1),
                            d.membership_drift(desired, again, new_users),
                            d.users_to_disable(desired, again), 2)
    assert log.count() == 0


def test_teams_to_create_per_org(spark):
    # Made-up dashboard config and team archive for the test.
    toml = ('[[servers.group_mappings]]\ngroup_dn = "cn=MON_DBA,ou=Groups,dc=x"\norg_id = 1\n'
            'group_dn = "cn=mon_new,ou=Groups,dc=x"\ngroup_dn = "cn=*,ou=Groups,dc=x"\n'
            '  group_dn = "cn=Indented,dc=x"\n')
    files = table(spark, "landed_files", [
        dict(file_id=1, path="/etc/dashboards/org-1/ldap.toml", content=toml),
        dict(file_id=2, path="/archive/dashboards/org-1/teams-search.json",
             content='{"teams": [{"id": 5, "orgId": 1, "name": "mon_dba", "email": "", "memberCount": 2}]}')])
    teams = landed.dashboard_team_ingest(files)
    rows = {(r.org_id, r.team_name) for r in
            d.teams_to_create(landed.ldap_toml_team_names(files), teams).collect()}
    assert rows == {(1, "mon_new")}


def test_api_archive_error_wins_and_invalid_json(spark):
    # Made-up archived responses for the test, one deliberately truncated.
    files = table(spark, "landed_files", [
        dict(file_id=1, path="/archive/api/host.get/a.json",
             content='{"result": [{"hostid": "10", "host": "h", "status": "x", "groups": '
                     '[{"groupid": "5", "name": "G"}]}]}'),
        dict(file_id=2, path="/archive/api/host.get/b.json",
             content='{"result": [], "error": {"code": -1, "message": "m", "data": "d"}}'),
        dict(file_id=3, path="/archive/api/host.get/c.json", content='{"result": [')])
    hosts, errors = landed.api_snapshot_ingest(files)
    assert [(r.file_id, r.pos, r.hostid, r.status, r.groups[0].groupid) for r in hosts.collect()] == [
        (1, 0, 10, None, 5)]
    assert {(r.file_id, r.code) for r in errors.collect()} == {(2, -1), (3, None)}
    assert errors.filter(F.col("file_id") == 3).count() == 1


def test_dashboard_memberships_first_mapping_wins(spark):
    # Made-up group mappings and team archive for the test.
    toml = ('[[servers.group_mappings]]\ngroup_dn = "cn=G1,ou=Groups,dc=x"\norg_id = 3\norg_role = "Admin"\n\n'
            '[[servers.group_mappings]]\ngroup_dn = "cn=g1,ou=Other,dc=x"\norg_id = 3\norg_role = "Viewer"\n\n'
            '[[servers.group_mappings]]\ngroup_dn = "*"\norg_role = "Viewer"\n')
    files = table(spark, "landed_files", [
        dict(file_id=1, path="/etc/dashboards/org-3/ldap.toml", content=toml),
        dict(file_id=2, path="/dumps/d.ldif", content=LDIF),
        dict(file_id=3, path="/archive/dashboards/org-3/teams-search.json",
             content='{"teams": [{"id": 9, "orgId": 3, "name": "g1", "email": "", "memberCount": 0}]}')])
    rows = {(r.kind, r.org_id, r.team_id, r.login, r.role) for r in d.dashboard_user_memberships(
        landed.ldap_toml_group_mappings(files), _desired(spark), landed.dashboard_team_ingest(files)).collect()}
    assert rows == {("org", 3, None, "a", "Admin"), ("org", 3, None, "b", "Admin"),
                    ("org", 3, None, "*", "Viewer"), ("team", 3, 9, "a", "Member"),
                    ("team", 3, 9, "b", "Member")}


def test_raw_dumps_read_by_entry(spark, tmp_path):
    (tmp_path / "d.ldif").write_text(LDIF, encoding="utf-8")
    rows = {(r.group, r.user) for r in landed.directory_membership(
        landed.read_ldif_dumps(spark, str(tmp_path))).collect()}
    assert rows == {("G1", "a"), ("G1", "b"), ("g2", None)}


def test_archived_results_for_any_entity(spark):
    # Made-up archived group lookup responses for the test.
    files = table(spark, "landed_files", [
        dict(file_id=1, path="/archive/api/hostgroup.get/a.json",
             content='{"result": [{"groupid": "5", "name": "G"}, {"groupid": "x", "name": "H"}]}'),
        dict(file_id=2, path="/archive/api/hostgroup.get/b.json", content='{"error": {"code": 1, "message": "m"}}')])
    elements, errors = landed.archived_results(files, "/archive/api/hostgroup.get/",
                                               "groupid: STRING, name: STRING")
    assert [(r.pos, r.element.name) for r in elements.orderBy("pos").collect()] == [(0, "G"), (1, "H")]
    assert [(r.file_id, r.code) for r in errors.collect()] == [(2, 1)]


def test_planning_on_the_written_snapshots_finds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "next")
    jobs.directory_sync_apply(spark, sf001, out_dir=out)
    Tables(spark, sf001).landed_files.write.parquet(f"{out}/landed_files.parquet")
    assert jobs.directory_sync_plan(spark, out).count() == 0
    for name in ["user_groups", "access_users"]:
        assert getattr(Tables(spark, out), name).count() >= getattr(Tables(spark, sf001), name).count()


def test_a_retried_run_is_logged_once(spark, sf001, tmp_path):
    log = str(tmp_path / "audit")
    counts = [jobs.directory_sync_plan(spark, sf001, run_id=n, audit_path=log).count() for n in (1, 1, 2)]
    assert counts[0] > 0 and len(set(counts)) == 1
