-- Maintenances found by each maintenance lookup request (name terms cut to 128 characters).
WITH crit AS (
    SELECT DISTINCT request_id, field, CASE WHEN field = 'name' THEN substr(term, 1, 128) ELSE term END AS term, mode, combine
    FROM search_requests WHERE entity = 'maintenance'),
need AS (SELECT request_id, count(*) AS n, any_value(combine) AS combine FROM crit GROUP BY request_id),
f AS (
    SELECT 'name' AS field, maintenanceid, name AS value FROM maintenances
    UNION ALL SELECT 'description', maintenanceid, description FROM maintenances
    UNION ALL SELECT 'maintenanceid', maintenanceid, CAST(maintenanceid AS VARCHAR) FROM maintenances
),
hits AS (
    SELECT c.request_id, f.maintenanceid, count(DISTINCT (c.field, c.term, c.mode)) AS matched
    FROM crit c JOIN f ON f.field = c.field
    WHERE CASE c.mode
        WHEN 'exact' THEN f.value = c.term
        WHEN 'substring' THEN contains(lower(f.value), lower(c.term))
        WHEN 'prefix' THEN starts_with(lower(f.value), lower(c.term))
        WHEN 'wildcard' THEN lower(f.value) LIKE lower(replace(replace(replace(replace(c.term, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%')) ESCAPE '\'
        ELSE false END
    GROUP BY c.request_id, f.maintenanceid
)
SELECT h.request_id, m.maintenanceid, m.name, CAST(len(m.timeperiods) AS INTEGER) AS periods,
    list_sort(list_distinct(m.hostids)) AS hostids, list_sort(list_distinct(m.groupids)) AS groupids
FROM hits h JOIN need USING (request_id) JOIN maintenances m ON m.maintenanceid = h.maintenanceid
WHERE CASE WHEN lower(need.combine) = 'and' THEN h.matched = need.n ELSE h.matched >= 1 END
