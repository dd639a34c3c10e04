WITH a AS (
    SELECT DISTINCT id, coalesce(retweet_of, reply_to) AS original, created_at, user_verified, user_followers,
           factchecked, positive_score AS score, country, keywords
    FROM posts
    WHERE (reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT')) AND created_at IS NOT NULL
), so_far AS (
    -- The default frame takes in all rows of the same time.
    SELECT original, created_at, min(created_at) OVER (PARTITION BY original) AS first_reaction,
           count(*) OVER w AS re, count(*) FILTER (score > 0.6) OVER w AS pos,
           count(*) FILTER (score < 0.4) OVER w AS neg, count(*) FILTER (score BETWEEN 0.4 AND 0.6) OVER w AS neu
    FROM a WHERE original IS NOT NULL WINDOW w AS (PARTITION BY original ORDER BY created_at)
), judged AS (
    SELECT DISTINCT original, first_reaction, created_at AS onset, re, 1 - (abs(pos - neg) + neu) / re AS controversiality
    FROM so_far WHERE re >= 10
)
SELECT original, first_reaction, onset, re, controversiality FROM judged WHERE controversiality >= 0.5
QUALIFY row_number() OVER (PARTITION BY original ORDER BY onset) = 1
