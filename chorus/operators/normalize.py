"""From decoded statuses to flat reaction rows.

Steps, all narrow (no shuffle) and fused into one projection:

* the language gate keeps eight languages and unknown (NULL) ones;
* each gated status gets a *kind*, the first rule that holds: reply_quote,
  reply, retweeted_quote, quote, retweet, else none;
* every kind is flattened by one ``when`` chain into the stored row shape
  plus ``location`` and ``keyword_text`` (the text keywords come from);
* rows lacking a field their kind needs are flagged ``missing``.

``mode="original"`` reproduces the stored rows as the original pipeline
writes them: plain quotes are dropped and a repost of a quote takes the
quote's id and time. ``mode="corrected"`` keeps plain quotes and gives a
repost of a quote its own id and time.

A message may be delivered more than once; callers remove copies by
``(topic_partition, msg_offset)`` after projecting to the columns they keep,
so the shuffle moves narrow rows rather than raw JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.links import any_link_points_at_factchecker, points_at_factchecker
from chorus.functions.times import parse_status_time
from chorus.sources.messages import MESSAGE_KEY, computed_once, decode

# Languages with keyword models; a status in any other language is dropped,
# one without a language is kept.
LANGUAGES = ["de", "en", "es", "fr", "it", "pt", "el", "ru"]

STORED_KINDS = ["reply", "reply_quote", "retweeted_quote", "retweet"]
CORRECTED_KINDS = ["reply", "reply_quote", "retweeted_quote", "quote", "retweet"]

MAX_TEXT = 500
MAX_LANG = 10
SHORT_LOCATION = 4

BRANCH_COLUMNS = [
    "topic_partition", "msg_offset", "id", "text", "lang", "created_at",
    "user_verified", "user_followers", "location", "reply_to", "retweet_of",
    "factchecked", "keyword_text",
]


def _t() -> Column:
    """The status itself."""
    return F.col("s")


def _r() -> Column:
    """The reposted status, if any."""
    return F.col("s")["retweeted_status"]


def _q() -> Column:
    """The quoted status, if any."""
    return F.col("s")["quoted_status"]


def full_text(x: Column) -> Column:
    """``extended_tweet.full_text`` when truncated, else ``text``."""
    return F.when(x["truncated"] == F.lit(True), x["extended_tweet"]["full_text"]) \
        .otherwise(x["text"])


def first_link_factchecked(x: Column) -> Column:
    """The first top-level link points at a fact-checker; false without links."""
    return points_at_factchecker(F.get(x["urls"], 0)["expanded_url"])


def language_gate() -> Column:
    return F.col("is_status") & (F.col("lang").isNull() | F.col("lang").isin(LANGUAGES))


def gated_statuses(messages: DataFrame) -> DataFrame:
    """Decoded statuses passing the language gate (copies not yet removed)."""
    return decode(messages).where(language_gate())


def status_kind() -> Column:
    _T, _R = _t(), _r()
    has_reply = _T["in_reply_to_status_id"].isNotNull()
    is_quote = F.coalesce(_T["is_quote_status"], F.lit(False))
    has_repost = _R.isNotNull()
    return (
        F.when(has_reply & is_quote, "reply_quote")
        .when(has_reply, "reply")
        .when(is_quote & has_repost, "retweeted_quote")
        .when(is_quote, "quote")
        .when(has_repost, "retweet")
        .otherwise("none")
    )


def _by_kind(kind: Column, values: dict[str, Column]) -> Column:
    out = None
    for k, v in values.items():
        out = F.when(kind == k, v) if out is None else out.when(kind == k, v)
    return out


def flatten(gated: DataFrame, mode: str = "original") -> DataFrame:
    """Add ``kind``, the stored-row columns and the ``missing`` flag."""
    if mode not in ("original", "corrected"):
        raise ValueError(f"unknown mode {mode!r}")
    corrected = mode == "corrected"
    _T, _R, _Q = _t(), _r(), _q()
    df = gated.withColumn("kind", status_kind())
    kind = F.col("kind")
    own_text = full_text(_T)
    repost_text = full_text(_R)
    own_time = F.col("created_at")
    repost_time = parse_status_time(_R["created_at"])
    rq_id = _T["id"] if corrected else _R["id"]
    rq_time = own_time if corrected else repost_time
    quoted_text = _Q["text"]

    cols = {
        "id": _by_kind(kind, {
            "reply": _T["id"], "reply_quote": _T["id"], "retweeted_quote": rq_id,
            "quote": _T["id"], "retweet": _T["id"],
        }),
        "text": _by_kind(kind, {
            "reply": own_text, "reply_quote": own_text, "retweeted_quote": repost_text,
            "quote": own_text, "retweet": F.lit("RT"),
        }),
        "lang": F.when(kind == "retweeted_quote", _R["lang"]).otherwise(F.col("lang")),
        "created_at": F.when(kind == "retweeted_quote", rq_time).otherwise(own_time),
        "user_verified": _T["user"]["verified"],
        "user_followers": _T["user"]["followers_count"],
        "location": _T["user"]["location"],
        "reply_to": F.when(kind.isin("reply", "reply_quote"), _T["in_reply_to_status_id"]),
        "retweet_of": _by_kind(kind, {
            "reply_quote": _T["quoted_status_id"],
            "retweeted_quote": _R["quoted_status_id"],
            "quote": _T["quoted_status_id"],
            "retweet": _R["id"],
        }),
        "factchecked": _by_kind(kind, {
            "reply": first_link_factchecked(_T),
            "reply_quote": F.lit(True),
            "retweeted_quote": first_link_factchecked(_R),
            "quote": first_link_factchecked(_T),
            "retweet": F.lit(False),
        }),
        "keyword_text": _by_kind(kind, {
            "reply": own_text,
            "reply_quote": F.concat(_T["text"], F.lit(': "'), quoted_text, F.lit('"')),
            "retweeted_quote": F.coalesce(quoted_text, repost_text),
            "quote": F.coalesce(quoted_text, own_text),
            "retweet": _R["text"],
        }),
    }
    df = df.withColumns({f"_{name}": expr for name, expr in cols.items()})
    needs = _by_kind(kind, {
        "reply": F.lit(True),
        "reply_quote": _T["text"].isNotNull() & quoted_text.isNotNull(),
        "retweeted_quote": _R["quoted_status_id"].isNotNull(),
        "quote": _T["quoted_status_id"].isNotNull(),
        "retweet": _R["id"].isNotNull() & _R["text"].isNotNull(),
    })
    missing = (
        F.col("_id").isNull() | F.col("_created_at").isNull() | F.col("_text").isNull()
        | _T["user"].isNull() | ~F.coalesce(needs, F.lit(True))
    )
    df = df.withColumn("missing", kind.isin(CORRECTED_KINDS) & missing)
    return df.drop(*cols).withColumnsRenamed({f"_{name}": name for name in cols})


def kept_kinds(mode: str) -> list[str]:
    return CORRECTED_KINDS if mode == "corrected" else STORED_KINDS


def normalized(messages: DataFrame, mode: str = "original", kinds: list[str] | None = None,
               extra: list[Column] | None = None) -> DataFrame:
    """Flattened rows of the kept kinds with every needed field (with copies).

    ``extra`` names more columns to keep, made from the parsed status ``s``.
    """
    flat = computed_once(flatten(gated_statuses(messages), mode), "kind", "missing", *BRANCH_COLUMNS, *(extra or []))
    return flat.where(F.col("kind").isin(kinds or kept_kinds(mode)) & ~F.col("missing"))


def normalize_statuses(messages: DataFrame, mode: str = "original") -> DataFrame:
    """All kept reactions in one flat table, one row per message."""
    return normalized(messages, mode).select(
        "topic_partition", "msg_offset", "kind", *BRANCH_COLUMNS[2:],
    ).dropDuplicates(MESSAGE_KEY)


def branch_posts(messages: DataFrame, kind: str, mode: str = "original") -> DataFrame:
    """The flattened rows of one kind, in the stored row shape."""
    return normalized(messages, mode, [kind]).select(*BRANCH_COLUMNS).dropDuplicates(MESSAGE_KEY)


def filter_languages(messages: DataFrame) -> DataFrame:
    return gated_statuses(messages).select(
        "topic_partition", "msg_offset", "status_id", "lang",
    ).dropDuplicates(MESSAGE_KEY)


def classify_statuses(messages: DataFrame) -> DataFrame:
    return gated_statuses(messages).select(
        "topic_partition", "msg_offset", "status_id", status_kind().alias("kind"),
    ).dropDuplicates(MESSAGE_KEY)


def condense_statuses(messages: DataFrame) -> DataFrame:
    """Each gated status's own id, full text, language, time and user fields."""
    _T = _t()
    return gated_statuses(messages).select(
        "topic_partition", "msg_offset", _T["id"].alias("id"), full_text(_T).alias("text"),
        "lang", "created_at",
        _T["user"]["verified"].alias("user_verified"),
        _T["user"]["followers_count"].alias("user_followers"),
        _T["user"]["location"].alias("location"),
    ).dropDuplicates(MESSAGE_KEY)


def location_route() -> Column:
    """Where a kept row's location goes: looked up, absent, or lost.

    Bare reposts always go to the lookup; scored kinds only with a location
    longer than four code points, shorter ones are lost.
    """
    loc = F.col("location")
    return (
        F.when(loc.isNull(), "none")
        .when(F.col("kind") == "retweet", "lookup")
        .when(F.length(loc) > SHORT_LOCATION, "lookup")
        .otherwise("lost")
    )


def route_by_location(messages: DataFrame) -> DataFrame:
    return normalized(messages).select(
        "topic_partition", "msg_offset", "kind", "location", location_route().alias("route"),
    ).dropDuplicates(MESSAGE_KEY)


def _first_entity_link(x: Column) -> Column:
    links = F.when(x["extended_tweet"].isNotNull(), x["extended_tweet"]["entities"]["urls"]) \
        .otherwise(x["entities"]["urls"])
    return F.get(links, 0)["expanded_url"]


def embedded_links(messages: DataFrame) -> DataFrame:
    """First expanded link of the quoted and of the reposted status."""
    _Q, _R = _q(), _r()
    return gated_statuses(messages).where(_Q.isNotNull() | _R.isNotNull()).select(
        "topic_partition", "msg_offset",
        F.when(_Q.isNotNull(), _first_entity_link(_Q)).alias("quote_link"),
        F.when(_R.isNotNull(), _first_entity_link(_R)).alias("retweet_link"),
    ).dropDuplicates(MESSAGE_KEY)


def flag_factchecks(messages: DataFrame) -> DataFrame:
    """First top-level link test, as the stored flag is computed."""
    _T = _t()
    return gated_statuses(messages).select(
        "topic_partition", "msg_offset", "status_id",
        first_link_factchecked(_T).alias("factchecked"),
    ).dropDuplicates(MESSAGE_KEY)


def _all_lists(x: Column) -> list[Column]:
    return [x["urls"], x["entities"]["urls"], x["extended_tweet"]["entities"]["urls"]]


def flag_factchecks_all_links(messages: DataFrame) -> DataFrame:
    """Any link of the status, its quoted or its reposted status counts."""
    lists = _all_lists(_t()) + _all_lists(_q()) + _all_lists(_r())
    return gated_statuses(messages).select(
        "topic_partition", "msg_offset", "status_id",
        any_link_points_at_factchecker(lists).alias("factchecked"),
    ).dropDuplicates(MESSAGE_KEY)


def conform_check() -> tuple[Column, Column]:
    """(text length in code points, first violated limit or NULL)."""
    text_len = F.length("text")
    violation = (
        F.when(text_len > MAX_TEXT, "text")
        .when(F.length("lang") > MAX_LANG, "lang")
    )
    return text_len, violation


def conform_posts(messages: DataFrame) -> DataFrame:
    """Check flattened reactions against the stored table's length limits."""
    text_len, violation = conform_check()
    return normalized(messages).select(
        "topic_partition", "msg_offset", text_len.cast("int").alias("text_length"),
        violation.alias("violation"), violation.isNull().alias("conform_ok"),
    ).dropDuplicates(MESSAGE_KEY)


def reject_reason(mode: str = "original") -> Column:
    """The first reason a decoded, flattened message is not stored, else NULL.

    Reads ``status_lang``, the language of the status itself as gated
    (a repost of a quote stores the quote's language instead).
    """
    kind = F.col("kind")
    lang = F.col("status_lang")
    _, violation = conform_check()
    reason = (
        F.when(~F.col("valid_json"), "corrupt_json")
        .when(~F.col("is_status"), "not_a_status")
        .when(lang.isNotNull() & ~lang.isin(LANGUAGES), "language")
        .when(kind == "none", "not_a_reaction")
    )
    if mode == "original":
        reason = reason.when(kind == "quote", "plain_quote")
    return (
        reason.when(F.col("missing"), "missing_field")
        .when(location_route() == "lost", "short_location")
        .when(violation.isNotNull(), "too_long")
    )


def classified_messages(messages: DataFrame, mode: str = "original", extra: list[str] | None = None) -> DataFrame:
    """Every message decoded and flattened, with ``reject_reason`` (copies kept).

    ``extra`` names more columns of the decoded message to keep.

    Non-statuses and ungated statuses get a NULL kind; the reason chain
    checks the gate first, so those flattened columns are never read.
    """
    decoded = decode(messages).withColumn("gated", language_gate()) \
        .withColumn("status_lang", F.col("lang"))
    flat = flatten(decoded, mode)
    flat = flat.withColumn("kind", F.when(F.col("gated"), F.col("kind")))
    return computed_once(flat, "msg_value", "kind", *BRANCH_COLUMNS, *(extra or []), reject_reason(mode).alias("reject_reason"))


def rejected_statuses(messages: DataFrame, mode: str = "original") -> DataFrame:
    """Messages not stored, each with the first reason that applies."""
    return classified_messages(messages, mode).where(F.col("reject_reason").isNotNull()) \
        .select("topic_partition", "msg_offset", "msg_value", "reject_reason") \
        .dropDuplicates(MESSAGE_KEY)
