-- User groups unnested to one row per group and member; empty groups keep one row.
SELECT DISTINCT ON (usrgrpid, userid) usrgrpid, grpname, userid, username FROM (
    SELECT usrgrpid, name AS grpname, u.userid AS userid, u.username AS username
    FROM (SELECT usrgrpid, name, unnest(CASE WHEN len(users) = 0 THEN [NULL] ELSE users END) AS u FROM user_groups))
