"""Connected components against a plain union-find."""

import random

import pytest

from drover.llm.common import connected_components


def smallest_reachable(edges):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((top(a), top(b)))
            up[b] = a
    return {x: top(x) for x in up}


SHAPES = {
    "chain": [(i, i + 1) for i in range(60)],
    "star": [(500, i) for i in range(200)],
    "odd rows": [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None), (7, 6)],
    "random": [(random.Random(i).randrange(150), random.Random(-i - 1).randrange(150)) for i in range(90)],
    "none": [],
}


@pytest.mark.parametrize("name", SHAPES)
def test_components(spark, name):
    edges = spark.createDataFrame(SHAPES[name], "x bigint, y bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == smallest_reachable(SHAPES[name])


def test_components_of_text_nodes(spark):
    found = connected_components(spark.createDataFrame([("b", "c"), ("a", "c"), ("x", "y")], "x string, y string"))
    assert {r.node: r.component for r in found.collect()} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
