SELECT coalesce(retweet_of, reply_to) AS original,
       date_trunc('hour', created_at) AS window_start,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN text = 'RT' THEN 1 END) AS BIGINT) AS bare,
       CAST(count(positive_score) AS BIGINT) AS scored
FROM posts
WHERE coalesce(retweet_of, reply_to) IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
