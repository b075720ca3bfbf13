-- Plan item numbers, mail lines and owner-marker lines mined from maintenance descriptions.
WITH l AS (
    SELECT maintenanceid, string_split_regex(coalesce(description, ''), '\r\n|\r|\n') AS lines FROM maintenances
)
SELECT maintenanceid,
    list_sort(list_distinct(list_filter(list_transform(
        list_filter(lines, lambda s: regexp_matches(lower(s), 'п/п|g/g')),
        lambda s: regexp_replace(regexp_replace(s, '(?i)п/п|g/g', '', 'g'), '\s', '', 'g')), lambda s: s <> ''))) AS item_numbers,
    array_to_string(list_filter(lines, lambda s: regexp_matches(s, '(?i)@.*\.ru')), ';') AS mails,
    list_sort(list_distinct(list_transform(list_filter(lines, lambda s: contains(lower(s), lower('Ответственный'))),
        lambda s: regexp_replace(s, '\s', '', 'g')))) AS marker_lines
FROM l
