"""Reply threads and connected discussions over the stored posts.

Both are iterative joins. Each round is checkpointed to the shared
checkpoint folder, which cuts the lineage (a lost executor recomputes one
round, not all of them) and keeps plans small. The number of rounds grows
with the logarithm of the longest chain, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.components import connected_components
from chorus.session import ensure_checkpoint_dir


def reply_edges(posts: DataFrame) -> DataFrame:
    """``(id, parent)``: each replying id with its smallest ``reply_to``."""
    return posts.where(F.col("id").isNotNull() & F.col("reply_to").isNotNull()) \
        .groupBy("id").agg(F.min("reply_to").alias("parent"))


def reply_thread_roots(posts: DataFrame) -> DataFrame:
    """Root and depth of every reply's thread, by pointer jumping.

    State per id: the node ``ptr`` reached after ``depth`` hops. A round
    replaces ``ptr`` by the pointer of ``ptr`` (doubling the hops); an id is
    done when its ``ptr`` has no parent, i.e. is a root. Every chain has an
    id at each distance from its root, so a round that finishes no id means
    the rest lie on or lead into a cycle: they get NULL root and depth.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    state = reply_edges(posts).select(
        "id", F.col("parent").alias("ptr"), F.lit(1).alias("depth"), F.lit(False).alias("done"),
    ).checkpoint()
    while True:
        lookup = state.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("next_ptr"),
            F.col("depth").alias("next_depth"), F.col("done").alias("next_done"))
        active = state.where(~F.col("done"))
        stepped = active.join(lookup, "ptr", "left").select(
            "id",
            F.coalesce("next_ptr", "ptr").alias("ptr"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.col("next_ptr").isNull().alias("done"),
        )
        new_state = state.where("done").unionByName(stepped).checkpoint()
        finished = new_state.where("done").count() - state.where("done").count()
        state = new_state
        if finished == 0 or state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )


def vertices(posts: DataFrame) -> DataFrame:
    return posts.select(F.explode(F.array("id", "reply_to", "retweet_of")).alias("vertex")) \
        .where(F.col("vertex").isNotNull()).distinct()


def discussion_components(posts: DataFrame) -> DataFrame:
    """Each vertex with the smallest vertex of its component and its size.

    Vertices are all post ids, answered and quoted posts included; a post
    without links is a component of its own.
    """
    links = posts.select("id", F.explode(F.array("reply_to", "retweet_of")).alias("other"))
    labels = vertices(posts).join(connected_components(links), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        "vertex", "component", F.col("size").cast("bigint"))
