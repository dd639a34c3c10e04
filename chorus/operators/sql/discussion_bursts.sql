WITH t AS (
    SELECT coalesce(retweet_of, reply_to) AS original, created_at
    FROM posts WHERE coalesce(retweet_of, reply_to) IS NOT NULL AND created_at IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(created_at) OVER (PARTITION BY original ORDER BY created_at) IS NULL
                     OR created_at - lag(created_at) OVER (PARTITION BY original ORDER BY created_at)
                        > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM t
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY original ORDER BY created_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM g
)
SELECT original, min(created_at) AS session_start, max(created_at) AS session_end,
       CAST(count(*) AS BIGINT) AS rows
FROM s GROUP BY original, session
