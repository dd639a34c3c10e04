SELECT id, CAST(count(DISTINCT positive_score) AS BIGINT) AS n_scores,
       min(positive_score) AS min_score, max(positive_score) AS max_score
FROM posts
WHERE (reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT'))
  AND positive_score IS NOT NULL
GROUP BY id
HAVING count(DISTINCT positive_score) >= 2
