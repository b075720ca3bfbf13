-- One row per distinct (path, body) with first id, first arrival and number of copies.
SELECT path, body, min(message_id) AS first_id, min(received_at) AS first_at, count(*) AS copies
FROM landed_messages GROUP BY path, body
