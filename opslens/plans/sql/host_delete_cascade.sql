-- Hosts deleted by exact hostid lookups, their items, and triggers left with no surviving item.
WITH ids AS (
    SELECT DISTINCT TRY_CAST(trim(term) AS BIGINT) AS hostid FROM search_requests
    WHERE entity = 'host' AND field = 'hostid' AND mode = 'exact'
), gh AS (SELECT hostid FROM hosts WHERE hostid IN (SELECT hostid FROM ids)),
gi AS (SELECT itemid FROM host_items WHERE hostid IN (SELECT hostid FROM gh)),
fi AS (SELECT DISTINCT triggerid, unnest(list_transform(functions, lambda f: f.itemid)) AS itemid FROM triggers),
gt AS (
    SELECT triggerid FROM fi GROUP BY triggerid
    HAVING bool_and(itemid IN (SELECT itemid FROM gi) OR itemid NOT IN (SELECT itemid FROM host_items))
       AND bool_or(itemid IN (SELECT itemid FROM gi))
)
SELECT 'host' AS kind, hostid AS id FROM gh
UNION ALL SELECT 'item', itemid FROM gi
UNION ALL SELECT 'trigger', triggerid FROM gt
