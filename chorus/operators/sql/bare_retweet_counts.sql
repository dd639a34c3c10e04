SELECT retweet_of AS original, CAST(count(*) AS BIGINT) AS bare_rts
FROM posts
WHERE text = 'RT'
GROUP BY retweet_of
