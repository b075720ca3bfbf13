-- Per enabled user group: members, host-group rights by level and tag filter count.
SELECT usrgrpid, name, gui_access,
    CAST(len(list_distinct(list_transform(users, lambda u: u.userid))) AS INTEGER) AS users,
    list_sort(list_distinct(list_transform(users, lambda u: u.username))) AS usernames,
    list_sort(list_distinct(list_transform(list_filter(hostgroup_rights, lambda r: r.permission = 3), lambda r: r.id))) AS read_write,
    list_sort(list_distinct(list_transform(list_filter(hostgroup_rights, lambda r: r.permission = 2), lambda r: r.id))) AS read_only,
    list_sort(list_distinct(list_transform(list_filter(hostgroup_rights, lambda r: r.permission = 0), lambda r: r.id))) AS denied,
    CAST(len(tag_filters) AS INTEGER) AS tag_filters
FROM user_groups WHERE users_status = 0
