"""Jaro similarity as one Spark SQL expression (no Python UDF).

Strings are compared as code point sequences. The match window is
``floor(max(|a|, |b|) / 2) - 1``; each character of ``a``, in order, takes
the first unmatched equal character of ``b`` inside its window. With ``m``
matches and ``t`` the positions where the k-th matched characters of the
two strings differ, the score is ``(m/|a| + m/|b| + (m - t)/m) / 3``.

``variant="standard"`` is the textbook measure: the window is at least 0
and ``t`` is halved. ``variant="original"`` keeps two quirks of the
original pipeline's scalar: the window may be -1 (so two equal one-character
strings score 0) and ``t`` is not halved.

The whole computation is a single ``aggregate`` whose state carries both
code point arrays, so when the optimizer copies the expression (for example
into a pushed-down filter) each copy is one fold, not a cascade of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_INTS = "array<int>"


def code_points(s: Column) -> Column:
    return F.regexp_extract_all(s, F.lit("(?s)."), 0)


def _int_range(n: Column) -> Column:
    """0 .. n-1, empty when n is 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast(EMPTY_INTS))


def jaro(a_str: Column, b_str: Column, variant: str = "standard") -> Column:
    if variant not in ("standard", "original"):
        raise ValueError(f"unknown variant {variant!r}")
    chars = F.struct(code_points(a_str).alias("a"), code_points(b_str).alias("b"))

    def fold(c: Column) -> Column:
        a, b = c["a"], c["b"]
        la, lb = F.size(a), F.size(b)
        window = F.floor(F.greatest(la, lb) / 2).cast("int") - 1
        if variant == "standard":
            window = F.greatest(window, F.lit(0))
        start = F.struct(
            F.array_repeat(F.lit(False), lb).alias("used"),
            F.array().cast(EMPTY_INTS).alias("ma"),
        )

        def step(acc: Column, i: Column) -> Column:
            lo = F.greatest(F.lit(0), i - window)
            hi = F.least(i + window + 1, lb)
            ai = F.get(a, i)
            j = F.get(F.filter(
                F.when(hi > lo, F.sequence(lo, hi - 1)).otherwise(F.array().cast(EMPTY_INTS)),
                lambda k: ~F.get(acc["used"], k) & (F.get(b, k) == ai),
            ), 0)
            # Fold over a one-element array to name the matched position once.
            return F.aggregate(F.array(j), acc, lambda cur, jj: F.when(jj.isNull(), cur).otherwise(
                F.struct(
                    F.transform(cur["used"], lambda u, k: u | (k == jj)).alias("used"),
                    F.concat(cur["ma"], F.array(i)).alias("ma"),
                )))

        def finish(st: Column) -> Column:
            ma = st["ma"]
            mb = F.filter(_int_range(lb), lambda k: F.get(st["used"], k))
            m = F.size(ma)
            mismatched = F.size(F.filter(
                _int_range(m), lambda k: F.get(a, F.get(ma, k)) != F.get(b, F.get(mb, k))))
            t = mismatched / 2.0 if variant == "standard" else mismatched.cast("double")
            return (
                F.when((la == 0) & (lb == 0), F.lit(1.0))
                .when(m == 0, F.lit(0.0))
                .otherwise((m / la + m / lb + (m - t) / m) / 3.0)
            )

        return F.aggregate(_int_range(la), start, step, finish)

    # Bind both code point arrays once as a lambda variable.
    return F.aggregate(F.array(chars), F.lit(None).cast("double"), lambda _, c: fold(c))


def with_jaro(df: DataFrame, left: str, right: str, out: str = "score",
              variant: str = "standard") -> DataFrame:
    """Add ``out``, the Jaro similarity of string columns ``left`` and ``right``."""
    return df.withColumn(out, jaro(F.col(left), F.col(right), variant))
