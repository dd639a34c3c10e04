r"""Reference SQL (DuckDB) for places, keywords, sentiment and the ingest.

DuckDB lower-cases a final capital sigma to ``σ`` and its ``\s`` is ASCII
only, so the helpers below spell out the Unicode rules the queries use.
"""

from chorus.operators.sql.statuses import FLATTENED, GATED_STATUSES, _REASONS

# Unicode white space, as one regular-expression class body.
_WS_CLASS = r"\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WS = f"[{_WS_CLASS}]+"
_LANGS = "('de', 'en', 'es', 'fr', 'it', 'pt', 'el', 'ru')"


def _lower(expr: str) -> str:
    """Unicode lower case with the final-sigma rule."""
    return rf"lower(regexp_replace({expr}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"


def _loc_tokens(expr: str) -> str:
    return (f"list_filter(regexp_split_to_array({_lower(f'replace({expr}, {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')}, "
            f"'{_WS}'), lambda t: t <> '')")


def _words(expr: str) -> str:
    return rf"regexp_extract_all({_lower(expr)}, '[\p{{L}}\p{{M}}\p{{Nd}}]+')"


LOAD_GAZETTEER = rf"""
SELECT token, tier, code, NOT regexp_matches(token, '[{_WS_CLASS}]') AS single_token
FROM gazetteer
"""

GAZETTEER_CONFLICTS = """
SELECT token, array_to_string(list_sort(list(DISTINCT code)), ',') AS codes,
       CAST(count(DISTINCT tier) AS BIGINT) AS tiers
FROM gazetteer GROUP BY token HAVING count(DISTINCT code) > 1
"""

_PLACES = GATED_STATUSES + """
, loc AS (
    SELECT DISTINCT json_extract_string(js, '$.user.location') AS location
    FROM k WHERE json_extract_string(js, '$.user.location') IS NOT NULL
), lt AS (
    SELECT location, """ + _loc_tokens("location") + """ AS t FROM loc
), tok AS (
    SELECT location, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM lt
), mt AS (
    SELECT tok.location, tok.pos, gz.tier, gz.code
    FROM tok JOIN (SELECT DISTINCT token, tier, code FROM gazetteer) gz ON gz.token = tok.token
), pl AS (
    SELECT location,
           arg_min(code, pos) FILTER (WHERE tier = 0) AS country_code,
           arg_min(code, pos) FILTER (WHERE tier = 1) AS city_code
    FROM mt GROUP BY location
), res AS (
    SELECT loc.location, pl.country_code, pl.city_code,
           (pl.country_code IS NULL AND pl.city_code IS NULL AND length(loc.location) >= 4) AS asks,
           gc.lat, gc.lon, gc.code AS geocode
    FROM loc LEFT JOIN pl ON pl.location = loc.location
    LEFT JOIN geocodes gc ON gc.location = loc.location
), placed AS (
    SELECT location,
           coalesce(country_code, city_code, CASE WHEN asks THEN geocode END) AS country,
           CASE WHEN country_code IS NOT NULL THEN 'country'
                WHEN city_code IS NOT NULL THEN 'city'
                WHEN asks AND geocode IS NOT NULL THEN 'geocode' END AS matched_by
    FROM res
)"""

MATCH_COUNTRY = _PLACES + "\nSELECT location, country_code AS code FROM res\n"
MATCH_CITY = _PLACES + """
SELECT location, CASE WHEN country_code IS NULL THEN city_code END AS code FROM res
"""
GEOCODE_FALLBACK = _PLACES + """
SELECT location, CASE WHEN asks THEN lat END AS lat, CASE WHEN asks THEN lon END AS lon,
       geocode AS code
FROM res WHERE asks
"""
GEOLOCATE_POSTS = _PLACES + "\nSELECT location, country, matched_by FROM placed\n"

LOCATION_COVERAGE = _PLACES + """
, msgs AS (
    SELECT json_extract_string(js, '$.user.location') AS location FROM k
)
SELECT p.matched_by, CAST(count(DISTINCT msgs.location) AS BIGINT) AS locations,
       CAST(count(*) AS BIGINT) AS messages
FROM msgs LEFT JOIN placed p ON p.location = msgs.location
GROUP BY p.matched_by
"""

UNRESOLVED_LOCATIONS = _PLACES + """
, msgs AS (
    SELECT json_extract_string(js, '$.user.location') AS location, CAST(count(*) AS BIGINT) AS messages
    FROM k GROUP BY 1
), un AS (
    SELECT msgs.location, msgs.messages FROM msgs JOIN placed p ON p.location = msgs.location
    WHERE p.country IS NULL
)
SELECT location, messages, CAST(rank() OVER (ORDER BY messages DESC) AS BIGINT) AS rank FROM un
"""

_TRIM = f"regexp_replace(token, '^[{_WS_CLASS}]+|[{_WS_CLASS}]+$', '', 'g')"

GEOLOCATE_PHRASES = GATED_STATUSES + """
, loc AS (
    SELECT DISTINCT json_extract_string(js, '$.user.location') AS location
    FROM k WHERE json_extract_string(js, '$.user.location') IS NOT NULL
), lt AS (
    SELECT location, list_filter(regexp_split_to_array(""" + _lower("location") + """,
           '[""" + _WS_CLASS + """,]+'), lambda x: x <> '') AS t
    FROM loc
), ph AS (
    SELECT location, i, n, array_to_string(list_slice(t, i, i + n - 1), ' ') AS phrase
    FROM lt, LATERAL generate_series(1, len(lt.t)) AS a(i), LATERAL generate_series(1, len(lt.t)) AS b(n)
    WHERE i + n - 1 <= len(t)
), gz AS (
    SELECT DISTINCT """ + _TRIM + """ AS phrase, tier, code FROM gazetteer
), best AS (
    SELECT ph.location, arg_min(gz.code, [gz.tier, -ph.n, ph.i]) AS country
    FROM ph JOIN gz ON gz.phrase = ph.phrase
    GROUP BY ph.location
)
SELECT loc.location, best.country FROM loc LEFT JOIN best ON best.location = loc.location
"""

_KEPT = FLATTENED + """
, kept AS (
    SELECT topic_partition, msg_offset, kind, text, lang, keyword_text FROM fl
    WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing
), kt AS (
    SELECT topic_partition, msg_offset, lang, unnest(""" + _words("keyword_text") + """) AS token
    FROM kept WHERE lang IN """ + _LANGS + """
), kw AS (
    SELECT topic_partition, msg_offset, list_sort(list(DISTINCT token)) AS keywords
    FROM kt
    WHERE length(token) >= 2
      AND NOT EXISTS (SELECT 1 FROM stop_words sw WHERE sw.lang = kt.lang AND sw.word = kt.token)
      AND EXISTS (SELECT 1 FROM pos_lexicon p WHERE p.lang = kt.lang AND p.token = kt.token
                  AND p.pos IN ('PROPN', 'ADJ', 'NOUN', 'VERB'))
    GROUP BY topic_partition, msg_offset
), stoks AS (
    SELECT kept.topic_partition, kept.msg_offset, unnest(""" + _words("text") + """) AS token, kept.lang
    FROM kept WHERE kind <> 'retweet'
), hits AS (
    SELECT stoks.topic_partition, stoks.msg_offset,
           count(CASE WHEN lx.polarity > 0 THEN 1 END) AS pos_hits,
           count(CASE WHEN lx.polarity < 0 THEN 1 END) AS neg_hits
    FROM stoks JOIN (SELECT DISTINCT lang, token, polarity FROM sentiment_lexicon) lx
      ON lx.lang = stoks.lang AND lx.token = stoks.token
    GROUP BY 1, 2
)"""

EXTRACT_KEYWORDS = _KEPT + """
SELECT kept.topic_partition, kept.msg_offset, kept.lang,
       coalesce(kw.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM kept LEFT JOIN kw ON kw.topic_partition = kept.topic_partition AND kw.msg_offset = kept.msg_offset
"""

SCORE_SENTIMENT = _KEPT + """
SELECT kept.topic_partition, kept.msg_offset,
       (coalesce(h.pos_hits, 0) + 1.0) / (coalesce(h.pos_hits, 0) + coalesce(h.neg_hits, 0) + 2.0)
           AS positive_score
FROM kept LEFT JOIN hits h ON h.topic_partition = kept.topic_partition AND h.msg_offset = kept.msg_offset
WHERE kept.kind <> 'retweet'
"""

SCORE_SENTIMENT_LEXICON = """
WITH texts AS (
    SELECT DISTINCT lang, text FROM posts WHERE text IS NOT NULL AND text <> 'RT'
), tk AS (
    SELECT lang, text, unnest(""" + _words("text") + """) AS token FROM texts
), hits AS (
    SELECT tk.lang, tk.text,
           count(CASE WHEN lx.polarity > 0 THEN 1 END) AS pos_hits,
           count(CASE WHEN lx.polarity < 0 THEN 1 END) AS neg_hits
    FROM tk JOIN (SELECT DISTINCT lang, token, polarity FROM sentiment_lexicon) lx
      ON lx.lang = tk.lang AND lx.token = tk.token
    GROUP BY 1, 2
)
SELECT t.lang, t.text, CAST(coalesce(h.pos_hits, 0) AS BIGINT) AS pos_hits,
       CAST(coalesce(h.neg_hits, 0) AS BIGINT) AS neg_hits,
       (coalesce(h.pos_hits, 0) + 1.0) / (coalesce(h.pos_hits, 0) + coalesce(h.neg_hits, 0) + 2.0) AS score
FROM texts t LEFT JOIN hits h ON h.lang IS NOT DISTINCT FROM t.lang AND h.text = t.text
"""

INGEST_STATUSES = _KEPT.replace(FLATTENED, FLATTENED + _REASONS, 1).replace(
    ", kept AS (\n    SELECT topic_partition, msg_offset, kind, text, lang, keyword_text FROM fl\n"
    "    WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing\n)",
    ", kept AS (\n    SELECT fl.* FROM fl JOIN rr ON rr.topic_partition = fl.topic_partition\n"
    "      AND rr.msg_offset = fl.msg_offset WHERE rr.reject_reason IS NULL\n)", 1,
) + """
, loc AS (SELECT DISTINCT location FROM kept WHERE location IS NOT NULL)
, lt AS (SELECT location, """ + _loc_tokens("location") + """ AS t FROM loc)
, tok AS (SELECT location, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM lt)
, mt AS (
    SELECT tok.location, tok.pos, gz.tier, gz.code
    FROM tok JOIN (SELECT DISTINCT token, tier, code FROM gazetteer) gz ON gz.token = tok.token
), pl AS (
    SELECT location, arg_min(code, pos) FILTER (WHERE tier = 0) AS country_code,
           arg_min(code, pos) FILTER (WHERE tier = 1) AS city_code
    FROM mt GROUP BY location
), placed AS (
    SELECT loc.location,
           coalesce(pl.country_code, pl.city_code,
                    CASE WHEN length(loc.location) >= 4 THEN gc.code END) AS country
    FROM loc LEFT JOIN pl ON pl.location = loc.location
    LEFT JOIN geocodes gc ON gc.location = loc.location
)
SELECT kept.topic_partition, kept.msg_offset, kept.id, kept.text, kept.lang, kept.created_at,
       kept.user_verified, kept.user_followers, kept.reply_to, kept.retweet_of, kept.factchecked,
       CASE WHEN kept.kind <> 'retweet' THEN
           (coalesce(h.pos_hits, 0) + 1.0) / (coalesce(h.pos_hits, 0) + coalesce(h.neg_hits, 0) + 2.0)
       END AS positive_score,
       CAST(NULL AS DOUBLE) AS negative_score,
       placed.country,
       coalesce(kw.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM kept
LEFT JOIN hits h ON h.topic_partition = kept.topic_partition AND h.msg_offset = kept.msg_offset
LEFT JOIN kw ON kw.topic_partition = kept.topic_partition AND kw.msg_offset = kept.msg_offset
LEFT JOIN placed ON placed.location = kept.location
"""

# Query name -> SQL text.
# Stored reactions without those that a delete notice names.
PURGE_DELETED_POSTS = "WITH stored AS (" + INGEST_STATUSES + """), own AS (
    SELECT DISTINCT topic_partition, msg_offset, CAST(json_extract_string(msg_value, '$.id') AS BIGINT) AS status_id
    FROM status_messages WHERE json_valid(msg_value)
), notices AS (
    SELECT DISTINCT CAST(json_extract_string(msg_value, '$.delete.status.id') AS BIGINT) AS deleted
    FROM status_messages WHERE json_valid(msg_value)
)
SELECT s.topic_partition, s.msg_offset, s.id, s.text
FROM stored s JOIN own o ON o.topic_partition = s.topic_partition AND o.msg_offset = s.msg_offset
WHERE NOT EXISTS (SELECT 1 FROM notices n WHERE n.deleted = s.id OR n.deleted = o.status_id)
"""


def monitor_discussions() -> str:
    """The metrics over the rows that an ingest of all messages stores."""
    from chorus.operators.sql import load

    return f"WITH posts AS ({INGEST_STATUSES}) SELECT * FROM ({load('discussion_metrics')})"


QUERIES = {
    "purge_deleted_posts": PURGE_DELETED_POSTS,
    "load_gazetteer": LOAD_GAZETTEER,
    "gazetteer_conflicts": GAZETTEER_CONFLICTS,
    "match_country": MATCH_COUNTRY,
    "match_city": MATCH_CITY,
    "geocode_fallback": GEOCODE_FALLBACK,
    "geolocate_posts": GEOLOCATE_POSTS,
    "geolocate_phrases": GEOLOCATE_PHRASES,
    "location_coverage": LOCATION_COVERAGE,
    "unresolved_locations": UNRESOLVED_LOCATIONS,
    "extract_keywords": EXTRACT_KEYWORDS,
    "score_sentiment": SCORE_SENTIMENT,
    "score_sentiment_lexicon": SCORE_SENTIMENT_LEXICON,
    "ingest_statuses": INGEST_STATUSES,
}
