-- Work orders starting on 2026-01-05 whose plan name or schedule has a letter or digit.
SELECT DISTINCT work_id, source_file, row_number, plan_name, item_text, work_start, host, hostgroup, description, executor
FROM work_orders
WHERE try_strptime(regexp_extract(work_start, '^(\d{1,2}\.\d{1,2}\.\d{4})', 1), '%d.%m.%Y')::DATE = DATE '2026-01-05'
  AND (regexp_matches(coalesce(plan_name, ''), '[\p{L}\p{N}]') OR regexp_matches(coalesce(item_text, ''), '[\p{L}\p{N}]'))
