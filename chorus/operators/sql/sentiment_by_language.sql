WITH s AS (
    SELECT DISTINCT * FROM posts
    WHERE (reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT'))
      AND positive_score IS NOT NULL
)
SELECT lang, CAST(count(*) AS BIGINT) AS rows, avg(positive_score) AS mean_score,
       count(CASE WHEN positive_score > 0.6 THEN 1 END) / count(*) AS positive_share,
       count(CASE WHEN positive_score < 0.4 THEN 1 END) / count(*) AS negative_share
FROM s GROUP BY lang
