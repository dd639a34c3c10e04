"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that occurs in a link.

    ``links`` has two columns of one orderable integer type; a component is
    named by its smallest vertex. Rows with a NULL end are ignored, and a
    link from a vertex to itself only makes that vertex known.

    Alternating large-star and small-star steps: first every vertex links
    its larger neighbours to the smallest vertex it knows, then its smaller
    ones. The graph keeps at most its number of links, and ends as one star
    per component. Long chains halve in a round, so rounds grow with the
    logarithm of the longest path. The loop ends at the fixed point only.

    Minima are partially aggregated before they are shuffled, and the links
    of a hub meet them in a join that adaptive execution can split. Each
    round is checkpointed to the shared folder, so a lost executor costs one
    round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    ends = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    state, before = ends.where("hi > lo"), None
    while (now := _fingerprint(state)) != before:
        before = now
        state = _small_star(_large_star(state)).distinct().checkpoint()
    members = state.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    known = ends.select(F.explode(F.array("hi", "lo")).alias("vertex")).distinct()
    return known.join(members, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    arcs = both.select(F.col("hi").alias("at"), F.col("lo").alias("other"))
    least = arcs.groupBy("at").agg(F.min("other").alias("least"))
    return arcs.where("other > at").join(least, "at").select(
        F.col("other").alias("hi"), F.least("least", "at").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")) \
        .where("hi > lo")
    return moved.unionByName(least.select("hi", F.col("least").alias("lo")))
