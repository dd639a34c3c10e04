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
    SELECT original, unnest(list_distinct(keywords)) AS keyword FROM a
), counts AS (
    SELECT original, keyword, CAST(count(*) AS BIGINT) AS occurrences FROM occ GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY original ORDER BY occurrences DESC) AS BIGINT) AS rank
    FROM counts
)
SELECT original, keyword, occurrences, rank FROM ranked WHERE rank <= 5
