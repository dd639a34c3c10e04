WITH reacted AS (
    SELECT DISTINCT id, coalesce(retweet_of, reply_to) AS original, created_at, user_verified, user_followers, factchecked,
           positive_score AS score, country, keywords
    FROM posts
    WHERE created_at IS NOT NULL AND (reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT'))
), checked AS (
    SELECT original, min(created_at) AS first_factcheck FROM reacted WHERE factchecked GROUP BY original
), sided AS (
    SELECT original, first_factcheck, score, sign(epoch(created_at) - epoch(first_factcheck)) AS side,
           CASE WHEN score > 0.6 THEN 1 WHEN score < 0.4 THEN -1 WHEN score IS NOT NULL THEN 0 END AS stance
    FROM reacted JOIN checked USING (original)
), summed AS (
    SELECT original, first_factcheck, side, count(*) AS re, avg(score) AS score,
           1 - (abs(coalesce(sum(stance), 0)) + count(*) FILTER (WHERE stance = 0)) / count(*) AS controversiality
    FROM sided GROUP BY original, first_factcheck, side
)
SELECT c.original, c.first_factcheck, coalesce(b.re, 0) AS before_re, coalesce(a.re, 0) AS after_re,
       b.score AS before_score, a.score AS after_score,
       b.controversiality AS before_controversiality, a.controversiality AS after_controversiality
FROM checked c
LEFT JOIN summed b ON b.original = c.original AND b.side = -1
LEFT JOIN summed a ON a.original = c.original AND a.side = 1
