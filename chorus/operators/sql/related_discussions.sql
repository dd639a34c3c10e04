WITH a AS (
    SELECT DISTINCT id, coalesce(retweet_of, reply_to) AS post, created_at, user_verified, user_followers,
           factchecked, positive_score, country, keywords
    FROM posts WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT')
), discussed AS (
    SELECT post FROM a WHERE post IS NOT NULL GROUP BY post HAVING count(*) >= 3
), counts AS (
    SELECT post, keyword, count(*) AS n
    FROM (SELECT post, unnest(list_distinct(keywords)) AS keyword FROM a SEMI JOIN discussed USING (post))
    WHERE keyword IS NOT NULL GROUP BY ALL
), weights AS (
    SELECT post, keyword, n * ln((SELECT count(*) FROM discussed) / count(*) OVER (PARTITION BY keyword)) AS w FROM counts
), norms AS (
    SELECT post, sqrt(sum(w * w)) AS norm FROM weights GROUP BY post HAVING sum(w * w) > 0
)
SELECT x.post AS post_a, y.post AS post_b, count(*) AS shared_keywords,
       sum(x.w * y.w) / (any_value(nx.norm) * any_value(ny.norm)) AS similarity
FROM weights x JOIN weights y ON x.keyword = y.keyword AND x.post < y.post
JOIN norms nx ON nx.post = x.post JOIN norms ny ON ny.post = y.post
GROUP BY x.post, y.post HAVING similarity >= 0.3
