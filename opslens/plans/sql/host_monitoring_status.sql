-- Hosts each planned-work host name finds by case-insensitive substring, with status details.
WITH w AS (
    SELECT DISTINCT name AS wanted FROM (
        SELECT unnest(string_split(regexp_replace(regexp_replace(coalesce(host, ''), '\r\n|\r|\n', ',', 'g'),
                                                   '[^A-Za-z0-9.,-]', '', 'g'), ',')) AS name
        FROM work_orders) WHERE name <> ''
), h AS (SELECT * FROM hosts WHERE status IN (0, 1))
SELECT w.wanted, h.hostid, h.host,
    CASE h.status WHEN 0 THEN 'monitored' WHEN 1 THEN 'unmonitored' END AS status_label,
    h.proxy_hostid, h.maintenanceid,
    list_sort(list_distinct(list_filter(list_transform(h.interfaces, lambda i: i.ip), lambda x: x IS NOT NULL))) AS ips,
    (SELECT CASE x.available WHEN 0 THEN '0-default' WHEN 1 THEN '1-available' WHEN 2 THEN '2-unavailable' END
     FROM (SELECT unnest(h.interfaces) AS x) ORDER BY x.interfaceid DESC LIMIT 1) AS availability,
    list_sort(list_distinct(list_filter(list_transform(h.interfaces, lambda i: i.error), lambda e: e IS NOT NULL AND e <> ''))) AS errors,
    list_sort(list_distinct(list_transform(h.groups, lambda g: g.name))) AS groups
FROM w JOIN h ON contains(lower(h.host), lower(w.wanted))
