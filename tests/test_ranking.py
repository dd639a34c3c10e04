"""Distributed ranking helpers against a brute-force rank."""

import random

from chorus.functions.ranking import rank_descending, round_significant, top_k_with_ties


def brute_rank(values):
    return {i: 1 + sum(1 for w in values if w is not None and v is not None and w > v)
            if v is not None else None for i, v in enumerate(values)}


def test_rank_descending_with_ties_and_ranges(spark):
    rng = random.Random(7)
    values = [rng.choice([None, 0.0, 1.5, 2.0]) if i % 5 == 0 else rng.randint(0, 60) / 3
              for i in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = {r.i: r.rank for r in rank_descending(df, "v", buckets=6).collect()}
    assert got == brute_rank(values)


def test_top_k_keeps_boundary_ties(spark):
    values = [5.0, 4.0, 4.0, 3.0, 3.0, 3.0, 1.0]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = sorted((r.i, r.rank) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]


def test_round_significant(spark):
    df = spark.createDataFrame([(1.23456789012,), (0.000123456789012,), (None,)], "x double")
    got = [r[0] for r in df.select(round_significant("x")).collect()]
    assert got == [1.23456789, 0.000123456789, None]
