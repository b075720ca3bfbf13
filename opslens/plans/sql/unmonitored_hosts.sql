-- Planned-work host names that equal no host name ignoring case.
WITH w AS (
    SELECT DISTINCT work_id, name AS wanted FROM (
        SELECT work_id, unnest(string_split(regexp_replace(regexp_replace(coalesce(host, ''), '\r\n|\r|\n', ',', 'g'),
                                                            '[^A-Za-z0-9.,-]', '', 'g'), ',')) AS name
        FROM work_orders) WHERE name <> ''
)
SELECT wanted, count(DISTINCT work_id) AS requests FROM w
WHERE lower(wanted) NOT IN (SELECT lower(host) FROM hosts WHERE status IN (0, 1))
GROUP BY wanted
