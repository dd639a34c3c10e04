"""Thread roots and components against recursive SQL and hand-made graphs."""

import pytest

from chorus.operators import graph
from chorus.operators import sql as reference_sql
from chorus.plans import posts_jobs
from tests.helpers import assert_same_bag, data_dir

SCHEMA = "id bigint, reply_to bigint, retweet_of bigint"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reply_thread_roots", "discussion_components"])
def test_graph_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(posts_jobs, name)(spark, folder)
    assert assert_same_bag(df, reference_sql.load(name), folder) > 0


def test_thread_roots_chain_cycle_and_branch(spark):
    rows = [
        (1, 100, None), (2, 1, None), (3, 2, None), (4, 3, None),  # chain to root 100
        (10, 11, None), (11, 12, None), (12, 10, None),            # a cycle
        (13, 10, None),                                            # leads into the cycle
        (20, 30, None), (20, 25, None),                            # two parents: smallest wins
        (None, 5, None),                                           # no id: no edge
    ]
    got = {r.id: (r.root, r.depth) for r in
           graph.reply_thread_roots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[4] == (100, 4) and got[1] == (100, 1)
    assert got[10] == got[11] == got[12] == got[13] == (None, None)
    assert got[20] == (25, 1)
    assert None not in got


def test_components_star_and_isolated(spark):
    rows = [(2, 1, None), (3, 1, None), (4, None, 3), (9, 8, None), (7, None, None)]
    got = {r.vertex: (r.component, r.size) for r in
           graph.discussion_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 8: (8, 2), 9: (8, 2), 7: (7, 1)}


def test_long_thread_is_one_component_in_few_rounds(spark, monkeypatch):
    from chorus.operators import components

    rounds = []
    step = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda edges: rounds.append(1) or step(edges))
    path = [0, *range(199, 0, -1)]
    links = spark.createDataFrame(list(zip(path, path[1:])), "a bigint, b bigint")
    got = components.connected_components(links).collect()
    assert {r.vertex for r in got} == set(path)
    assert {r.component for r in got} == {0}
    assert len(rounds) <= 12


def test_components_equal_union_find_on_random_graphs(spark):
    import random

    from chorus.operators.components import connected_components

    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    root = {v: v for pair in links for v in pair}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    rows = [*links, (None, 3), (4, None)]
    got = connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()
    assert {r.vertex: r.component for r in got} == {v: find(v) for v in root}
