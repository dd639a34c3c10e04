"""Reference SQL of the metrics per discussed post.

All of them read one table of measures. Each post's rows are gathered once;
a participant is a struct of what tells rows apart, a reaction adds its
fact-check flag and score, and distinct structs are counted.
"""

MEASURES = """
WITH entry AS (
    SELECT *, {id: id, created: created_at, verified: user_verified, followers: user_followers,
               country: country, keywords: keywords} AS participant
    FROM posts
), placed AS (
    SELECT coalesce(retweet_of, reply_to) AS post, FALSE AS bare, * FROM entry
    WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT')
    UNION ALL
    SELECT retweet_of AS post, TRUE AS bare, * FROM entry WHERE text = 'RT'
), scored AS (
    SELECT *, {who: participant, checked: factchecked, score: positive_score} AS reaction FROM placed
), measures AS (
    SELECT post,
           min(created_at) AS first_seen,
           max(created_at) AS last_seen,
           count(DISTINCT participant) AS reach,
           count(DISTINCT participant) FILTER (user_verified) AS verified,
           coalesce(list_sum(list_transform(list_distinct(list(participant)),
               lambda p: CASE WHEN p.followers > 0 THEN log10(p.followers) ELSE 0 END)), 0) AS weighted_reach,
           string_agg(DISTINCT country, ', ' ORDER BY country) AS codes,
           count(DISTINCT country) AS n_codes,
           nullif(count(*) FILTER (bare), 0) AS n_bare,
           count(DISTINCT reaction) FILTER (NOT bare)::DOUBLE AS n,
           count(DISTINCT reaction) FILTER (NOT bare AND positive_score > 0.6)::DOUBLE AS liked,
           count(DISTINCT reaction) FILTER (NOT bare AND positive_score BETWEEN 0.4 AND 0.6)::DOUBLE AS neither,
           count(DISTINCT reaction) FILTER (NOT bare AND positive_score < 0.4)::DOUBLE AS disliked,
           count(DISTINCT reaction) FILTER (NOT bare AND factchecked)::DOUBLE AS checked,
           count(DISTINCT reaction) FILTER (NOT bare AND positive_score IS NOT NULL)::DOUBLE AS n_scored
    FROM scored GROUP BY post
), discussed AS (
    SELECT *, 1 - (abs(liked - disliked) + neither) / n AS split,
           (1 - (abs(liked - disliked) + neither) / n) * log10(reach) AS weighted_split
    FROM measures WHERE post IS NOT NULL AND n > 0
), ranked AS (
    -- Nine significant digits: sums of logarithms depend on their order.
    SELECT *, CAST(printf('%.8e', weighted_split) AS DOUBLE) AS sort_key FROM discussed
)
"""

_VIEW = """
SELECT post AS tweet_id, first_seen AS earliest, {latest} AS latest, reach AS resonance,
       weighted_reach AS resonance_adjusted, liked AS pos_re, neither AS neu_re, disliked AS neg_re,
       n_bare AS bare_rts, n AS all_re, liked / n AS positivity, disliked / n AS negativity,
       {neutrality} AS neutrality_abs, split AS controversiality,
       weighted_split AS controversiality_adjusted, codes AS countries, n_codes AS countries_count{more}
FROM discussed
"""

QUERIES = {
    "discussion_metrics": MEASURES + _VIEW.format(
        latest="first_seen", neutrality="(disliked + n_bare) / (n + n_bare)", more=""),
    "discussion_metrics_corrected": MEASURES + _VIEW.format(
        latest="last_seen", neutrality="(neither + coalesce(n_bare, 0)) / (n + coalesce(n_bare, 0))",
        more=", verified AS verified_users"),
    "controversiality": MEASURES + """
SELECT post AS original, reach AS resonance, n AS all_re, liked AS pos_re, neither AS neu_re,
       disliked AS neg_re, split AS controversiality
FROM discussed
""",
    "discussion_quality": MEASURES + """
SELECT post AS original, checked / n AS factchecked_share, n_scored / n AS scored_share,
       verified / reach AS verified_share
FROM discussed
""",
    "discussion_reach": MEASURES + """
SELECT post AS original, first_seen AS earliest, first_seen AS latest, reach AS resonance,
       weighted_reach AS resonance_adjusted, verified AS verified_users
FROM measures
""",
    "discussion_countries": MEASURES + """
SELECT post AS original, codes AS countries, n_codes AS countries_count FROM measures
""",
    "rank_discussions": MEASURES + """
SELECT post AS tweet_id, weighted_split AS controversiality_adjusted, rank() OVER (ORDER BY sort_key DESC) AS rank
FROM ranked
""",
    "top_controversial": MEASURES + """
SELECT post AS tweet_id, rank() OVER (ORDER BY sort_key DESC) AS rank, weighted_split AS controversiality_adjusted,
       split AS controversiality, reach AS resonance, n AS all_re
FROM ranked QUALIFY rank <= 100
""",
    "metrics_page": MEASURES + """
SELECT row_number() OVER (ORDER BY sort_key DESC, post) AS position, post AS tweet_id, reach AS resonance,
       weighted_split AS controversiality_adjusted, codes AS countries
FROM ranked WHERE reach >= 10 QUALIFY position BETWEEN 21 AND 70
""",
}
