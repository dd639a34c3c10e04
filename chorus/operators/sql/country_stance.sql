WITH a AS (
    SELECT id, retweet_of AS original, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE text <> 'RT' AND retweet_of IS NOT NULL AND reply_to IS NULL
    UNION
    SELECT id, retweet_of, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NOT NULL AND reply_to IS NOT NULL
    UNION
    SELECT id, reply_to, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NULL AND reply_to IS NOT NULL
)
SELECT original, country, CAST(count(*) AS BIGINT) AS all_re,
       CAST(count(CASE WHEN positive_score > 0.6 THEN 1 END) AS BIGINT) AS pos_re,
       CAST(count(CASE WHEN positive_score >= 0.4 AND positive_score <= 0.6 THEN 1 END) AS BIGINT) AS neu_re,
       CAST(count(CASE WHEN positive_score < 0.4 THEN 1 END) AS BIGINT) AS neg_re
FROM a WHERE country IS NOT NULL
GROUP BY original, country
