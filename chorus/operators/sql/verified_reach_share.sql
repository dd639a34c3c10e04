WITH took_part AS (
    SELECT DISTINCT id, coalesce(retweet_of, reply_to) AS original, created_at, user_verified, user_followers, country, keywords
    FROM posts WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text IS NOT NULL)
), weighted AS (
    SELECT original, user_verified, CASE WHEN user_followers > 0 THEN log10(user_followers) ELSE 0 END AS weight FROM took_part
)
SELECT original, sum(weight) AS resonance_adjusted,
       coalesce(sum(weight) FILTER (WHERE user_verified), 0) AS verified_reach,
       coalesce(sum(weight) FILTER (WHERE user_verified), 0) / nullif(sum(weight), 0) AS verified_share
FROM weighted GROUP BY original
