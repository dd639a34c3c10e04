WITH reactions AS (
    SELECT id, retweet_of AS original, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE text <> 'RT' AND retweet_of IS NOT NULL AND reply_to IS NULL
    UNION
    SELECT id, retweet_of, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NOT NULL AND reply_to IS NOT NULL
    UNION
    SELECT id, reply_to, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NULL AND reply_to IS NOT NULL
)
SELECT original,
       CAST(count(*) AS DOUBLE) AS all_re,
       CAST(sum(CASE WHEN positive_score > 0.6 THEN 1 ELSE 0 END) AS DOUBLE) AS pos_re,
       CAST(sum(CASE WHEN positive_score >= 0.4 AND positive_score <= 0.6 THEN 1 ELSE 0 END) AS DOUBLE) AS neu_re,
       CAST(sum(CASE WHEN positive_score < 0.4 THEN 1 ELSE 0 END) AS DOUBLE) AS neg_re
FROM reactions
GROUP BY original
