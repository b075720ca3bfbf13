-- Lengths are summed between neighbouring interval ends, each stretch tested against all intervals.
WITH month AS (
  SELECT m::DATE AS month, epoch(m)::BIGINT AS since, epoch(m + INTERVAL 1 MONTH)::BIGINT AS until
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS s(m)
), down AS (
  SELECT DISTINCT i.hostid, p.clock AS since, CASE WHEN p.r_clock = 0 THEN 1767225600 ELSE p.r_clock END AS until
  FROM problems p JOIN (SELECT triggerid, unnest(functions).itemid AS itemid FROM triggers) f ON f.triggerid = p.objectid
  JOIN host_items i ON i.itemid = f.itemid WHERE p.severity IN (4, 5)
), target AS (
  SELECT maintenanceid, unnest(hostids) AS hostid FROM maintenances
  UNION SELECT m.maintenanceid, h.hostid FROM (SELECT maintenanceid, unnest(groupids) AS groupid FROM maintenances) m
        JOIN (SELECT hostid, unnest(groups).groupid AS groupid FROM hosts) h USING (groupid)
), planned AS (
  SELECT DISTINCT t.hostid, p.start_date AS since, p.start_date + p.period AS until
  FROM target t JOIN (SELECT maintenanceid, unnest(timeperiods) AS p FROM maintenances) m USING (maintenanceid)
  WHERE p.timeperiod_type = 0
), host AS (SELECT DISTINCT hostid FROM hosts WHERE status = 0),
edge AS (
  SELECT hostid, since AS ts FROM down UNION SELECT hostid, until FROM down
  UNION SELECT hostid, since FROM planned UNION SELECT hostid, until FROM planned
  UNION SELECT hostid, since FROM host, month UNION SELECT hostid, until FROM host, month
), stretch AS (
  SELECT hostid, ts AS since, lead(ts) OVER (PARTITION BY hostid ORDER BY ts) AS until FROM edge
), judged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM planned p WHERE p.hostid = s.hostid AND p.since <= s.since AND p.until > s.since) AS planned,
         EXISTS (SELECT 1 FROM down d WHERE d.hostid = s.hostid AND d.since <= s.since AND d.until > s.since) AS down
  FROM stretch s
), total AS (
  SELECT h.hostid, m.month, m.until - m.since AS seconds,
         coalesce(sum(j.until - j.since) FILTER (WHERE j.planned), 0)::BIGINT AS planned_seconds,
         coalesce(sum(j.until - j.since) FILTER (WHERE j.down AND NOT j.planned), 0)::BIGINT AS down_seconds
  FROM host h CROSS JOIN month m LEFT JOIN judged j ON j.hostid = h.hostid AND j.since >= m.since AND j.until <= m.until
  GROUP BY ALL
)
SELECT hostid, month, planned_seconds, down_seconds,
       100 * (1 - down_seconds / nullif(seconds - planned_seconds, 0)) AS availability
FROM total
