WITH RECURSIVE links AS (
    SELECT id AS a, reply_to AS b FROM posts WHERE id IS NOT NULL AND reply_to IS NOT NULL
    UNION SELECT id, retweet_of FROM posts WHERE id IS NOT NULL AND retweet_of IS NOT NULL
), undirected AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), v AS (
    SELECT id AS vertex FROM posts WHERE id IS NOT NULL
    UNION SELECT reply_to FROM posts WHERE reply_to IS NOT NULL
    UNION SELECT retweet_of FROM posts WHERE retweet_of IS NOT NULL
), reach(vertex, other) AS (
    SELECT vertex, vertex FROM v
    UNION
    SELECT r.vertex, u.b FROM reach r JOIN undirected u ON u.a = r.other
), comp AS (
    SELECT vertex, min(other) AS component FROM reach GROUP BY vertex
)
SELECT vertex, component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp
