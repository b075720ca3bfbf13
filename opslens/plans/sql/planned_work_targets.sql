-- Each work order's host list and host group resolved to ids, with names matching no host exactly.
WITH o AS (SELECT DISTINCT ON (work_id) * FROM work_orders),
n AS (
    SELECT work_id, unnest(list_filter(string_split(regexp_replace(regexp_replace(coalesce(host, ''), '\r\n|\r|\n', ',', 'g'),
                                                   '[^A-Za-z0-9.,-]', '', 'g'), ','), lambda x: x <> '')) AS wanted,
        generate_subscripts(list_filter(string_split(regexp_replace(regexp_replace(coalesce(host, ''), '\r\n|\r|\n', ',', 'g'),
                                                   '[^A-Za-z0-9.,-]', '', 'g'), ','), lambda x: x <> ''), 1) AS pos
    FROM o
), h AS (SELECT * FROM hosts WHERE status IN (0, 1)),
hid AS (SELECT n.work_id, list_sort(list_distinct(list(h.hostid))) AS hostids FROM n JOIN h ON contains(lower(h.host), lower(n.wanted)) GROUP BY n.work_id),
g AS (SELECT DISTINCT x.groupid, x.name FROM (SELECT unnest(groups) AS x FROM h)),
gid AS (SELECT o.work_id, list_sort(list_distinct(list(g.groupid))) AS groupids FROM o JOIN g ON g.name = o.hostgroup GROUP BY o.work_id),
nf AS (
    SELECT work_id, list(wanted ORDER BY p) AS not_found FROM (
        SELECT work_id, wanted, min(pos) AS p FROM n
        WHERE lower(wanted) NOT IN (SELECT lower(host) FROM h) GROUP BY work_id, wanted)
    GROUP BY work_id
)
SELECT o.work_id, coalesce(hid.hostids, []::BIGINT[]) AS hostids, coalesce(gid.groupids, []::BIGINT[]) AS groupids,
    coalesce(nf.not_found, []::VARCHAR[]) AS not_found
FROM o LEFT JOIN hid USING (work_id) LEFT JOIN gid USING (work_id) LEFT JOIN nf USING (work_id)
