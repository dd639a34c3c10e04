WITH arrived AS (
    SELECT topic_partition, msg_offset, min(received_at) AS received_at
    FROM status_messages GROUP BY 1, 2
), pairs AS (
    SELECT *, lag(msg_offset) OVER w AS before, lag(received_at) OVER w AS received_before
    FROM arrived WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset)
)
SELECT topic_partition, before + 1 AS first_missing, msg_offset - 1 AS last_missing,
       received_before, received_at AS received_after
FROM pairs WHERE msg_offset > before + 1
