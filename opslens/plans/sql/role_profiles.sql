-- Per role: users, users with an enabled medium, and distinct user groups of its users.
WITH g AS (SELECT roleid, unnest(list_transform(usrgrps, lambda x: x.usrgrpid)) AS usrgrpid FROM access_users)
SELECT u.roleid, count(DISTINCT u.userid) AS users,
    count(DISTINCT u.userid) FILTER (WHERE len(list_filter(u.medias, lambda m: m.active = 0)) > 0) AS users_with_media,
    coalesce((SELECT count(DISTINCT usrgrpid) FROM g WHERE g.roleid = u.roleid), 0) AS groups
FROM access_users u GROUP BY u.roleid
