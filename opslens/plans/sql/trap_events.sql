-- SNMP trap texts parsed into host line, sender, source address and ordered varbinds.
WITH t AS (SELECT message_id, received_at, string_split_regex(body, '\r?\n') AS lines
           FROM landed_messages WHERE path = '/traps/snmptrapd'),
v AS (SELECT message_id, received_at, lines,
        list_transform(list_filter(lines[3:], lambda s: trim(s) <> ''),
                       lambda s: {'oid': regexp_extract(s, '^(\S*)', 1), 'value': regexp_extract(s, '^\S*\s+(.*)$', 1)}) AS vb
      FROM t)
SELECT message_id, received_at, lines[1] AS host_line, lines[2] AS sender,
    coalesce(
        (list_filter(vb, lambda x: contains(x.oid, 'snmpTrapAddress.0') OR contains(x.oid, '1.3.6.1.6.3.18.1.3.0')))[-1].value,
        nullif(regexp_extract(split_part(lines[2], '->', 1), '.*\[([^\]]*)\]', 1), '')) AS source_address,
    vb AS varbinds
FROM v
