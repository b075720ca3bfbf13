-- Maintenances matching each work order's plan-name pattern by name or by the start of the description.
WITH w AS (
    SELECT DISTINCT work_id, replace(substr(plan_name, 1, 128), '"', '*') AS pat FROM work_orders
    WHERE regexp_matches(coalesce(plan_name, ''), '[\p{L}\p{N}]')
), p AS (
    SELECT work_id, replace(replace(replace(replace(pat, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') AS l FROM w
), m AS (
    SELECT p.work_id, x.maintenanceid,
        lower(x.name) LIKE lower(p.l) ESCAPE '\' AS by_name,
        lower(x.description) LIKE lower(p.l || '%') ESCAPE '\' AS by_desc
    FROM p, maintenances x
)
SELECT work_id, maintenanceid,
    CASE WHEN by_name AND by_desc THEN 'both' WHEN by_name THEN 'name' ELSE 'description' END AS matched_by
FROM m WHERE by_name OR by_desc
