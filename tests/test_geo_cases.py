"""Geolocation rules on a small made-up gazetteer and resolver table."""

import pytest

from chorus.operators import geo

GAZETTEER = [
    ("germany", "de", 0), ("france", "fr", 0), ("paris", "fr", 0), ("texas", "us", 0),
    ("usa", "us", 0), ("россия", "ru", 0), ("🇪🇸", "es", 0), ("puerto rico", "us", 0),
    ("lyon", "fr", 1), ("leeds", "gb", 1),
]
GEOCODES = [("The Big Apple", 40.7, -74.0, "us"), ("zzz", 1.0, 1.0, "nz")]

# location: (original rules, corrected phrase rules)
EXPECTED = {
    "Berlin, Germany": ("de", "de"),
    "Paris, Texas": ("fr", "fr"),
    "Lyon Germany": ("de", "de"),
    "Leeds": ("gb", "gb"),
    "Paris,France": (None, "fr"),
    "Москва РОССИЯ": ("ru", "ru"),
    "hola 🇪🇸": ("es", "es"),
    "Puerto Rico": (None, "us"),
    "The Big Apple": ("us", None),
    "zzz": (None, None),
    "USA": ("us", "us"),
    "somewhere": (None, None),
    "Lyon Texas": ("us", "us"),
}


@pytest.fixture(scope="module")
def tables(spark):
    gaz = spark.createDataFrame(GAZETTEER, "token string, code string, tier int")
    codes = spark.createDataFrame(GEOCODES, "location string, lat double, lon double, code string")
    locs = spark.createDataFrame([(k,) for k in EXPECTED], "location string")
    return locs, gaz, codes


def test_original_rules(tables):
    locs, gaz, codes = tables
    got = {r.location: (r.country, r.matched_by) for r in geo.geolocate(locs, gaz, codes).collect()}
    for loc, (want, _) in EXPECTED.items():
        assert got[loc][0] == want, loc
    assert got["Leeds"][1] == "city" and got["The Big Apple"][1] == "geocode"
    assert got["USA"][1] == "country" and got["somewhere"][1] is None


def test_phrase_rules(tables):
    locs, gaz, _ = tables
    got = {r.location: r.country for r in geo.geolocate_phrases(locs, gaz).collect()}
    for loc, (_, want) in EXPECTED.items():
        assert got[loc] == want, loc


def test_resolver_only_asked_without_gazetteer_match(tables):
    locs, gaz, codes = tables
    asked = {r.location for r in geo.geocode_fallback(locs, gaz, codes).collect()}
    assert "The Big Apple" in asked and "somewhere" in asked
    assert "zzz" not in asked and "USA" not in asked and "Leeds" not in asked
