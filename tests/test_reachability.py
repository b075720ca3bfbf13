"""Graphs with circles: root causes, components and nested directory groups against plain searches."""

import base64
import random

from builders import problem, table, trigger
from opslens.operators import directory, graph
from opslens.sources import landed


def upstream_of(edges, start):
    found, todo = {}, [(start, 0)]
    for node, hops in todo:  # grows while it is walked: breadth first
        for a, b in edges:
            if a == node and b not in found:
                found[b] = hops + 1
                todo.append((b, hops + 1))
    return found


def made_up_edges():
    pick = random.Random(4)
    edges = {(pick.randrange(12), pick.randrange(12)) for _ in range(14)}  # tangled circles
    edges |= {(20 + i, 21 + i) for i in range(6)} | {(26, 3), (5, 40), (40, 41), (41, 40), (41, 99)}
    return sorted(edges)


def test_root_causes_with_circular_dependencies(spark):
    edges = made_up_edges()
    nodes = sorted({node for edge in edges for node in edge} - {99}) + [50]
    triggers = table(spark, "triggers", [trigger(n, [], dependencies=[b for a, b in edges if a == n]) for n in nodes])
    is_open = {n for n in nodes if n % 3} | {99}
    rows = [problem(100 + n, n, 1, r_clock=0 if n in is_open else 5) for n in [*nodes, 99]] + [problem(999, 1, 2)]
    found = {r.eventid: (r.upstream_open, r.is_root) for r in graph.root_cause_problems(
        table(spark, "problems", rows), triggers).collect()}
    expected = {}
    for row in rows:
        if row["r_clock"] == 0:
            count = len((set(upstream_of(edges, row["objectid"])) - {row["objectid"]}) & is_open)
            expected[row["eventid"]] = (count, count == 0)
    assert found == expected

    components = {r.node: r.component for r in graph.strong_components(
        spark.createDataFrame(edges, "start long, reached long")).collect()}
    circles = {}
    for a in nodes:
        circle = [b for b in upstream_of(edges, a) if b != a and a in upstream_of(edges, b)]
        if circle:
            circles[a] = max([a, *circle])
    sizes = list(components.values())
    assert {node: circle for node, circle in components.items() if sizes.count(circle) > 1} == circles


# A made-up directory: Ops holds Linux, Linux holds Night, and Night holds Ops.
GROUPS = {"CN=Ops,DC=x": ["CN=Night,DC=x"], "CN=Linux,DC=x": ["cn=ops,dc=X"], "CN=Ночь Night,DC=x": ["CN=Linux,DC=x"],
          "CN=Night,DC=x": ["CN=Linux,DC=x", "CN=Gone,DC=x"], "CN=Empty,DC=x": []}
USERS = {"CN=A,DC=x": ("A. a", ["CN=Ops,DC=x"]), "CN=B,DC=x": ("b", ["CN=Ночь Night,DC=x", "CN=Linux,DC=x"]),
         "CN=Юля,DC=x": ("юля", ["CN=Night,DC=x"]), "CN=No account,DC=x": ("", ["CN=Empty,DC=x"])}


def dump(line_end="\n", encode=False, fold=0):
    def line(name, value):
        text = f"{name}:: {base64.b64encode(value.encode()).decode()}" if encode else f"{name}: {value}"
        return (line_end + " ").join(text[i:i + fold] for i in range(0, len(text), fold)) if fold else text

    entries = [["# made up for the test", line("dn", dn), line("objectClass", "top"), line("OBJECTCLASS", "Group"),
                *[line("memberOf", g) for g in inside]] for dn, inside in GROUPS.items()]
    entries += [[line("dn", dn), "unreadable", "odd:: %%%", line("objectclass", "user"), line("sAMAccountName", account),
                 *[line("memberOf", g) for g in inside]] for dn, (account, inside) in USERS.items()]
    return (2 * line_end).join(line_end.join(entry) for entry in entries) + line_end


def members(records):
    return {tuple(r) for r in directory.effective_members(landed.directory_entries(records)).collect()}


def test_folded_and_encoded_dumps_give_the_same_members(spark):
    expected = {("cn=empty,dc=x", None, None)}
    above = [(dn.lower(), parent.lower()) for dn, parents in GROUPS.items() for parent in parents]
    known = {dn.lower() for dn in GROUPS}
    depths = {}
    for account, inside in USERS.values():
        for group in (g.lower() for g in inside if account):
            for reached, hops in {**upstream_of(above, group), group: 0}.items():
                key = (reached, account.lower().replace(" ", ""))
                depths[key] = min(depths.get(key, 99), hops + 1)
    expected |= {(*key, depth) for key, depth in depths.items() if key[0] in known}
    plain_edges = None
    for how in ({}, {"encode": True}, {"fold": 9}, {"encode": True, "fold": 20, "line_end": "\r\n"}):
        files = table(spark, "landed_files", [dict(file_id=1, path="/d.ldif", content=dump(**how))])
        assert members(landed.ldif_records(files, padded_lines_end_entries=False)) == expected
        edges = sorted(landed.directory_membership(landed.ldif_records(files)).collect(), key=str)
        plain_edges = plain_edges or edges
        assert edges == plain_edges and len(edges) > 4


def test_a_large_dump_spans_several_tasks(spark, tmp_path):
    (tmp_path / "dump.ldif").write_text((dump(fold=9) + "\n") * 400)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        records = landed.read_ldif_dumps(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() > 3
        assert records.count() == 400 * (len(GROUPS) + len(USERS))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
