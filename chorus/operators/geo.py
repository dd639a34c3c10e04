"""Placing free-text user locations in a country.

Rules, in order: the code of the leftmost location token found in the
country list (tier 0); else the leftmost token found in the city list
(tier 1), so a country token anywhere beats a city token anywhere; else, for
locations of at least four code points, the answer of an address resolver,
given as a table of ``(location, lat, lon, code)``; else unknown.

Tokens: commas deleted, lower-cased with Unicode rules (final sigma
included), split on runs of Unicode white space. Matching is exact.

Work is done once per *distinct* location, never per message: locations are
made distinct (a shuffle of short strings), tokenised, joined to the
broadcast gazetteer and reduced per location without another exchange, since
the distinct step already partitioned the rows by location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import SPACES_AROUND, location_tokens, location_tokens_comma_split
from chorus.operators.lookup import maybe_broadcast
from chorus.operators.normalize import gated_statuses
from chorus.sources.messages import MESSAGE_KEY

MIN_RESOLVER_LENGTH = 4


def status_locations(messages: DataFrame, *extra: str) -> DataFrame:
    """Each gated message once, with its outer user's location (may be NULL)."""
    return gated_statuses(messages).select(
        *MESSAGE_KEY, *extra, F.col("s")["user"]["location"].alias("location"),
    ).dropDuplicates(MESSAGE_KEY)


def distinct_locations(located: DataFrame) -> DataFrame:
    return located.where(F.col("location").isNotNull()).select("location").distinct()


def _lookup(gazetteer: DataFrame) -> DataFrame:
    return maybe_broadcast(gazetteer.select("token", "tier", "code").distinct())


def _leftmost(tier: int) -> Column:
    """Code of the leftmost matched token of one tier (NULL without one)."""
    return F.min(F.when(F.col("tier") == tier, F.struct("pos", "code")))["code"]


def gazetteer_matches(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per location: leftmost country-list and city-list codes."""
    tokens = locations.select(
        "location", F.posexplode(location_tokens(F.col("location"))).alias("pos", "token"))
    matched = tokens.join(_lookup(gazetteer), "token")
    per_location = matched.groupBy("location").agg(
        _leftmost(0).alias("country_code"),
        _leftmost(1).alias("city_code"),
    )
    return locations.join(per_location, "location", "left")


def asks_resolver() -> Column:
    """No token of the location is known, and it is long enough for an address."""
    return F.col("country_code").isNull() & F.col("city_code").isNull() & (F.length("location") >= MIN_RESOLVER_LENGTH)


def unplaced_locations(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The locations that only an address resolver can place."""
    return gazetteer_matches(locations, gazetteer).where(asks_resolver()).select("location")


def resolve_locations(locations: DataFrame, gazetteer: DataFrame,
                      geocodes: DataFrame) -> DataFrame:
    """Per location: ``country`` and ``matched_by`` (country, city, geocode).

    Also keeps ``country_code``, ``city_code`` and the resolver's ``lat``,
    ``lon`` and ``geocode`` for the locations it was asked about.
    """
    m = gazetteer_matches(locations, gazetteer)
    answers = maybe_broadcast(geocodes.select(
        "location", "lat", "lon", F.col("code").alias("geocode")))
    m = m.withColumn("asks_resolver", asks_resolver()).join(answers, "location", "left")
    geocode = F.when(F.col("asks_resolver"), F.col("geocode"))
    country = F.coalesce("country_code", "city_code", geocode)
    matched_by = (
        F.when(F.col("country_code").isNotNull(), "country")
        .when(F.col("city_code").isNotNull(), "city")
        .when(geocode.isNotNull(), "geocode")
    )
    return m.withColumn("country", country).withColumn("matched_by", matched_by)


def match_country(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return gazetteer_matches(locations, gazetteer).select(
        "location", F.col("country_code").alias("code"))


def match_city(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return gazetteer_matches(locations, gazetteer).select(
        "location",
        F.when(F.col("country_code").isNull(), F.col("city_code")).alias("code"))


def geocode_fallback(locations: DataFrame, gazetteer: DataFrame,
                     geocodes: DataFrame) -> DataFrame:
    """Resolver answers for locations no gazetteer token places."""
    r = resolve_locations(locations, gazetteer, geocodes)
    return r.where("asks_resolver").select(
        "location", "lat", "lon", F.col("geocode").alias("code"))


def geolocate(locations: DataFrame, gazetteer: DataFrame, geocodes: DataFrame) -> DataFrame:
    return resolve_locations(locations, gazetteer, geocodes).select(
        "location", "country", "matched_by")


def geolocate_phrases(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Corrected matching: commas separate, multi-word names match, longest first.

    Phrases are runs of consecutive tokens joined by one space, no longer
    than the longest gazetteer entry, so the work per location is bounded by
    its token count times that length.
    """
    gaz = gazetteer.select(F.regexp_replace("token", SPACES_AROUND, "").alias("phrase"), "tier", "code") \
        .where(F.col("phrase") != "")
    gaz = gaz.withColumn("words", F.size(F.split("phrase", " ")))
    longest = gaz.agg(F.max("words")).first()[0] or 1
    toks = locations.select("location", location_tokens_comma_split(F.col("location")).alias("t"))
    n = F.size("t")
    phrases = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.greatest(F.least(F.lit(longest), n - i), F.lit(1))),
            lambda k: F.struct(
                i.alias("pos"), k.alias("len"),
                F.array_join(F.slice("t", i + 1, k), " ").alias("phrase")),
        ),
    ))
    cand = toks.where(n > 0).select("location", F.explode(phrases).alias("p")).select(
        "location", "p.pos", "p.len", "p.phrase")
    matched = cand.join(maybe_broadcast(gaz.select("phrase", "tier", "code").distinct()), "phrase")
    best = matched.groupBy("location").agg(
        F.min(F.struct("tier", (-F.col("len")).alias("neg_len"), "pos", "code"))["code"]
        .alias("country"))
    return locations.join(best, "location", "left")


def located_messages(messages: DataFrame, gazetteer: DataFrame,
                     geocodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages per location, resolved locations) for coverage reports.

    Messages are counted per location with map-side partial aggregation, so
    a location shared by a third of all users costs no more than any other.
    """
    per_location = status_locations(messages).groupBy("location").agg(
        F.count(F.lit(1)).alias("messages"))
    resolved = geolocate(distinct_locations(per_location), gazetteer, geocodes)
    return per_location, resolved


def location_coverage(messages: DataFrame, gazetteer: DataFrame,
                      geocodes: DataFrame) -> DataFrame:
    per_location, resolved = located_messages(messages, gazetteer, geocodes)
    joined = per_location.join(resolved, "location", "left")
    return joined.groupBy("matched_by").agg(
        F.count("location").alias("locations"),
        F.sum("messages").cast("bigint").alias("messages"),
    )


def unresolved_locations(messages: DataFrame, gazetteer: DataFrame,
                         geocodes: DataFrame) -> DataFrame:
    from chorus.functions.ranking import rank_descending

    per_location, resolved = located_messages(messages, gazetteer, geocodes)
    unresolved = per_location.join(
        resolved.where(F.col("country").isNull()).select("location"), "location")
    return rank_descending(unresolved, "messages").select("location", "messages", "rank")


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Tokens mapped to more than one code, with their codes and tier count."""
    g = gazetteer.groupBy("token").agg(
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.count_distinct("tier").alias("tiers"),
    )
    return g.where(F.size("codes") > 1).select(
        "token", F.array_join("codes", ",").alias("codes"), F.col("tiers").cast("bigint"))
