"""Connected components of small graphs against a search from node to node."""

import random

from tillsight.operators.components import components
from tillsight.session import Workspace


def test_components_equal_a_search(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(100, 140)]
    rng.shuffle(path)
    edges = path + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(200, n) for n in range(201, 220)] + [(300, 300)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [] if node in expected else [node]
        while todo:
            at = todo.pop()
            if at not in expected:
                expected[at] = node
                todo += near[at]
    with Workspace(spark) as space:
        found = components(spark.createDataFrame(edges * 2, "a long, b long"), space).collect()
        assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
        assert components(spark.createDataFrame([], "a long, b long"), space).count() == 0
