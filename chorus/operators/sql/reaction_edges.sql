SELECT id,
       CASE WHEN retweet_of IS NOT NULL THEN retweet_of ELSE reply_to END AS original,
       created_at, user_verified, user_followers, factchecked, positive_score, country, keywords,
       CASE WHEN reply_to IS NOT NULL AND retweet_of IS NOT NULL THEN 'rt_quote'
            WHEN reply_to IS NOT NULL THEN 'reply'
            ELSE 'quote' END AS edge
FROM posts
WHERE reply_to IS NOT NULL
   OR (retweet_of IS NOT NULL AND text IS NOT NULL AND text <> 'RT')
