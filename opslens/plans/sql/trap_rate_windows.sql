-- Trap counts and distinct trap OIDs per source address over 15-minute windows every 5 minutes.
WITH t AS (SELECT message_id, received_at, string_split_regex(body, '\r?\n') AS lines
           FROM landed_messages WHERE path = '/traps/snmptrapd'),
v AS (SELECT message_id, received_at, lines,
        list_transform(list_filter(lines[3:], lambda s: trim(s) <> ''),
                       lambda s: {'oid': regexp_extract(s, '^(\S*)', 1), 'value': regexp_extract(s, '^\S*\s+(.*)$', 1)}) AS vb
      FROM t),
p AS (SELECT message_id, epoch(received_at) AS ts,
        coalesce((list_filter(vb, lambda x: contains(x.oid, 'snmpTrapAddress.0') OR contains(x.oid, '1.3.6.1.6.3.18.1.3.0')))[-1].value,
                 nullif(regexp_extract(split_part(lines[2], '->', 1), '.*\[([^\]]*)\]', 1), '')) AS source_address,
        list_transform(list_filter(vb, lambda x: ends_with(x.oid, 'snmpTrapOID.0')), lambda x: x.value) AS oids
      FROM v),
w AS (SELECT *, unnest([0, 1, 2]) AS k FROM p),
ws AS (SELECT *, (floor(ts / 300) - k) * 300 AS start FROM w)
SELECT source_address, to_timestamp(start) AS window_start, to_timestamp(start + 900) AS window_end,
    count(*) AS traps, CAST(len(list_distinct(flatten(list(oids)))) AS BIGINT) AS distinct_oids
FROM ws GROUP BY source_address, start
