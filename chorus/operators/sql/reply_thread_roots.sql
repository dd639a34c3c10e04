WITH RECURSIVE edges AS (
    SELECT id, min(reply_to) AS parent FROM posts
    WHERE id IS NOT NULL AND reply_to IS NOT NULL GROUP BY id
), walk AS (
    SELECT id, parent AS node, 1 AS depth FROM edges
    UNION ALL
    SELECT w.id, e.parent, w.depth + 1
    FROM walk w JOIN edges e ON e.id = w.node
    WHERE w.depth <= (SELECT count(*) FROM edges)
), ends AS (
    SELECT w.id, w.node, w.depth FROM walk w
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.id = w.node)
)
SELECT edges.id, ends.node AS root, CAST(ends.depth AS INTEGER) AS depth
FROM edges LEFT JOIN ends ON ends.id = edges.id
