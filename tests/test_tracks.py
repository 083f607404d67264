"""Connected components and box tracks against Python union-find."""

import os
import random
from framewatch.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comps.values() for n in ms}


def test_components_of_chain_and_random_graph(spark):
    rnd = random.Random(5)
    nodes = list(range(300))
    edges = [(i, i + 1) for i in range(0, 120)]  # one long chain
    edges += [(rnd.randrange(130, 300), rnd.randrange(130, 300)) for _ in range(120)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    e_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)
