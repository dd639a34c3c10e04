WITH r AS (
    SELECT coalesce(retweet_of, reply_to) AS original, created_at FROM posts
    WHERE coalesce(retweet_of, reply_to) IS NOT NULL AND created_at IS NOT NULL
), w AS (
    SELECT original, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * k) AS window_start
    FROM r, range(4) AS t(k)
), c AS (
    SELECT window_start, original, CAST(count(*) AS BIGINT) AS rows FROM w GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY rows DESC) AS BIGINT) AS rank FROM c
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, original, rows, rank
FROM ranked WHERE rank <= 10
