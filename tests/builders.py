"""Small DataFrames with the declared snapshot schemas, for hand-computed cases."""

from pyspark.sql.types import _parse_datatype_string

from opslens.sources import schemas


def table(spark, name, rows):
    """Rows given as dicts; missing fields are null, arrays default to empty."""
    schema = _parse_datatype_string(schemas.TABLES[name])
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is None and f.dataType.typeName() == "array":
                v = []
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def event(eventid, objectid, clock, value, ns=0, acknowledged=0, severity=3, name="p"):
    return dict(eventid=eventid, source=0, object=0, objectid=objectid, clock=clock, ns=ns,
                value=value, acknowledged=acknowledged, name=name, severity=severity)


def trigger(triggerid, itemids, value=1, status=0, dependencies=(), lastchange=0,
            expression="", recovery_expression=""):
    return dict(triggerid=triggerid, description=f"t{triggerid}", expression=expression,
                recovery_expression=recovery_expression, comments="", priority=3, status=status,
                value=value, state=0, lastchange=lastchange, flags=0,
                functions=[dict(functionid=i, itemid=i, name="last", parameter="") for i in itemids],
                dependencies=list(dependencies), tags=[])


def item(itemid, hostid, status=0):
    return dict(itemid=itemid, hostid=hostid, name=f"i{itemid}", key_=f"k{itemid}", type=0,
                value_type=0, delay="1m", status=status, units="", description="", params="",
                flags=0)


def host(hostid, name, status=0, groups=(), interfaces=(), macros=(), parent_templates=(),
         maintenance_status=0):
    return dict(hostid=hostid, host=name, name=name, status=status,
                maintenance_status=maintenance_status, maintenance_type=0,
                groups=[dict(groupid=g, name=n) for g, n in groups],
                interfaces=list(interfaces), tags=[], macros=list(macros),
                parent_templates=list(parent_templates))


def problem(eventid, objectid, clock, r_clock=0, acknowledged=0, severity=3, name="p"):
    return dict(eventid=eventid, source=0, object=0, objectid=objectid, clock=clock, ns=0,
                r_eventid=None, r_clock=r_clock, r_ns=0, acknowledged=acknowledged,
                severity=severity, name=name)
