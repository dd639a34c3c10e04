WITH a AS (
    SELECT id, retweet_of AS original, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE text <> 'RT' AND retweet_of IS NOT NULL AND reply_to IS NULL
    UNION
    SELECT id, retweet_of, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NOT NULL AND reply_to IS NOT NULL
    UNION
    SELECT id, reply_to, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
    FROM posts WHERE retweet_of IS NULL AND reply_to IS NOT NULL
), occ AS (
    SELECT original, positive_score, unnest(list_distinct(keywords)) AS keyword FROM a
)
SELECT original, keyword, CAST(count(*) AS BIGINT) AS reactions,
       CAST(count(CASE WHEN positive_score > 0.6 THEN 1 END) AS BIGINT) AS positive,
       CAST(count(CASE WHEN positive_score >= 0.4 AND positive_score <= 0.6 THEN 1 END) AS BIGINT) AS neutral,
       CAST(count(CASE WHEN positive_score < 0.4 THEN 1 END) AS BIGINT) AS negative
FROM occ GROUP BY original, keyword
