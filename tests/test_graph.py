"""Connected components against a plain union-find on small random graphs."""

from __future__ import annotations

import random

import pytest

from tessera.operators.graph import components


def by_hand(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
        else:
            [root(x) for x in (a, b) if x is not None]
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("links", [
    [],
    [(3, 3), (5, None), (None, None)],
    [(i, i + 1) for i in range(60)],
    [(i * 37 % 61, (i + 1) * 37 % 61) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(99, i) for i in range(50, 99)],
    [(random.Random(i).randrange(80), random.Random(-i - 1).randrange(80)) for i in range(50)],
])
def test_components_match_union_find(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == by_hand(links)
    assert found.count() == len(by_hand(links))
