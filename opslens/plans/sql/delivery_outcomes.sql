-- Chat delivery receipts as a Send/Error log.
WITH r AS (SELECT message_id, received_at, body::JSON AS j FROM landed_messages
           WHERE path = '/receipts/chat' AND json_valid(body))
SELECT message_id,
    CASE WHEN j ->> 'createdAt' IS NOT NULL THEN 'Send' ELSE 'Error' END AS outcome,
    CASE WHEN j ->> 'createdAt' IS NOT NULL
         THEN to_timestamp(CAST(substr(regexp_extract(j ->> 'createdAt', '^\d+'), 1, 10) AS BIGINT))
         ELSE received_at END AS at,
    CASE WHEN j ->> 'createdAt' IS NOT NULL THEN j ->> 'chatRoomId' END AS room,
    CASE WHEN j ->> 'createdAt' IS NULL THEN CAST(j ->> 'status_code' AS INTEGER) END AS status_code,
    CASE WHEN j ->> 'createdAt' IS NULL THEN j ->> 'message' END AS message
FROM r
