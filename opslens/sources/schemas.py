"""Declared schemas of the monitoring snapshot tables.

Tables are read with these DDL schemas instead of inferring them, so a file
with drifted types fails loudly at the scan instead of deep inside a job.
"""

TRIGGER_EVENTS = (
    "eventid BIGINT, source INT, object INT, objectid BIGINT, clock BIGINT, ns INT, "
    "value INT, acknowledged INT, name STRING, severity INT"
)

PROBLEMS = (
    "eventid BIGINT, source INT, object INT, objectid BIGINT, clock BIGINT, ns INT, "
    "r_eventid BIGINT, r_clock BIGINT, r_ns INT, acknowledged INT, severity INT, name STRING"
)

TRIGGERS = (
    "triggerid BIGINT, description STRING, expression STRING, recovery_expression STRING, "
    "comments STRING, priority INT, status INT, value INT, state INT, lastchange BIGINT, "
    "flags INT, templateid BIGINT, "
    "functions ARRAY<STRUCT<functionid: BIGINT, itemid: BIGINT, name: STRING, parameter: STRING>>, "
    "dependencies ARRAY<BIGINT>, tags ARRAY<STRUCT<tag: STRING, value: STRING>>"
)

HOST_ITEMS = (
    "itemid BIGINT, hostid BIGINT, name STRING, key_ STRING, type INT, value_type INT, "
    "delay STRING, status INT, units STRING, description STRING, params STRING, "
    "master_itemid BIGINT, templateid BIGINT, flags INT"
)

HOSTS = (
    "hostid BIGINT, host STRING, name STRING, status INT, maintenance_status INT, "
    "maintenanceid BIGINT, maintenance_type INT, proxy_hostid BIGINT, description STRING, "
    "groups ARRAY<STRUCT<groupid: BIGINT, name: STRING>>, "
    "interfaces ARRAY<STRUCT<interfaceid: BIGINT, main: INT, type: INT, useip: INT, ip: STRING, "
    "dns: STRING, port: STRING, available: INT, error: STRING>>, "
    "tags ARRAY<STRUCT<tag: STRING, value: STRING>>, "
    "macros ARRAY<STRUCT<macro: STRING, value: STRING, description: STRING>>, "
    "parent_templates ARRAY<STRUCT<templateid: BIGINT, name: STRING>>, "
    "inventory STRUCT<inventory_mode: INT, os: STRING, location: STRING, serialno_a: STRING>"
)

MAINTENANCES = (
    "maintenanceid BIGINT, name STRING, description STRING, maintenance_type INT, "
    "active_since BIGINT, active_till BIGINT, tags_evaltype INT, "
    "timeperiods ARRAY<STRUCT<timeperiodid: BIGINT, timeperiod_type: INT, start_date: BIGINT, "
    "period: BIGINT, every: INT, month: INT, dayofweek: INT, day: INT, start_time: INT>>, "
    "hostids ARRAY<BIGINT>, groupids ARRAY<BIGINT>, "
    "tags ARRAY<STRUCT<tag: STRING, operator: INT, value: STRING>>"
)

WORK_ORDERS = (
    "work_id BIGINT, source_file STRING, row_number STRING, plan_name STRING, item_text STRING, "
    "work_start STRING, host STRING, hostgroup STRING, description STRING, executor STRING"
)

USER_GROUPS = (
    "usrgrpid BIGINT, name STRING, gui_access INT, users_status INT, debug_mode INT, "
    "users ARRAY<STRUCT<userid: BIGINT, username: STRING>>, "
    "hostgroup_rights ARRAY<STRUCT<id: BIGINT, permission: INT>>, "
    "tag_filters ARRAY<STRUCT<groupid: BIGINT, tag: STRING, value: STRING>>"
)

ACCESS_USERS = (
    "userid BIGINT, username STRING, name STRING, surname STRING, roleid BIGINT, "
    "autologout STRING, usrgrps ARRAY<STRUCT<usrgrpid: BIGINT, name: STRING>>, "
    "medias ARRAY<STRUCT<mediaid: BIGINT, mediatypeid: BIGINT, sendto: ARRAY<STRING>, "
    "active: INT, severity: INT, period: STRING>>"
)

LANDED_MESSAGES = "message_id BIGINT, received_at TIMESTAMP, path STRING, body STRING"

LANDED_FILES = "file_id BIGINT, path STRING, modified_at TIMESTAMP, content STRING"

SEARCH_REQUESTS = (
    "request_id BIGINT, entity STRING, field STRING, term STRING, mode STRING, combine STRING"
)

DASHBOARDS = (
    "dashboard_id BIGINT, org_id BIGINT, title STRING, is_folder BOOLEAN, folder_id BIGINT, "
    "grants ARRAY<STRUCT<kind: STRING, principal: STRING, permission: INT>>"
)

DASHBOARD_USERS = (
    "user_id BIGINT, login STRING, email STRING, name STRING, "
    "orgs ARRAY<STRUCT<org_id: BIGINT, name: STRING, role: STRING>>, "
    "teams ARRAY<STRUCT<team_id: BIGINT, org_id: BIGINT, name: STRING>>"
)

# References are (kind, id): host, hostgroup or trigger in conditions; user, usergroup,
# mediatype or script in operations.
ACTIONS = (
    "actionid BIGINT, name STRING, status INT, conditions ARRAY<STRUCT<kind: STRING, id: BIGINT>>, "
    "operations ARRAY<STRUCT<kind: STRING, id: BIGINT>>"
)

# One row per request; the struct of its kind is filled, the others are null.
ADMIN_REQUESTS = (
    "request_id BIGINT, "
    "account STRUCT<entity: STRING, action: STRING, id: BIGINT, username: STRING, name: STRING, "
    "surname: STRING, roleid: BIGINT, usrgrps: STRING, gui_access: STRING>, "
    "maintenance STRUCT<maintenanceid: BIGINT, name: STRING, active_since: BIGINT, active_till: BIGINT, "
    "maintenance_type: STRING, hostids: STRING, groupids: STRING, start_date: STRING, period: STRING, "
    "keep_periods: BOOLEAN>, "
    "membership STRUCT<target: STRING, target_id: BIGINT, action: STRING, user_id: BIGINT, "
    "account: STRING, role: STRING>, "
    "grants STRUCT<dashboard_id: BIGINT, access: ARRAY<STRING>>, "
    "lookup STRUCT<entity: STRING, id: BIGINT, term: STRING>"
)

TABLES = {
    "trigger_events": TRIGGER_EVENTS,
    "problems": PROBLEMS,
    "triggers": TRIGGERS,
    "host_items": HOST_ITEMS,
    "hosts": HOSTS,
    "maintenances": MAINTENANCES,
    "work_orders": WORK_ORDERS,
    "user_groups": USER_GROUPS,
    "access_users": ACCESS_USERS,
    "landed_messages": LANDED_MESSAGES,
    "landed_files": LANDED_FILES,
    "search_requests": SEARCH_REQUESTS,
    "dashboards": DASHBOARDS,
    "dashboard_users": DASHBOARD_USERS,
    "actions": ACTIONS,
    "admin_requests": ADMIN_REQUESTS,
}
