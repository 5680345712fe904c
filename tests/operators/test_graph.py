import random

from playtrail.operators.graph import connected_components
from tests.support import make_df, rows


def test_connected_components_handles_long_chains_and_isolated_nodes(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(200, leaf) for leaf in range(201, 260)]
    loops_and_duplicates = [(300, 300), (301, 302), (302, 301), (301, 302)]
    edges = chain + star + loops_and_duplicates
    random.Random(1).shuffle(edges)
    expected = [set(range(151)), set(range(200, 260)), {300}, {301, 302}, {400}]

    nodes_df = make_df(
        spark, {"node": "bigint"}, [(node,) for group in expected for node in group]
    )
    edges_df = make_df(spark, {"source": "bigint", "target": "bigint"}, edges)
    actual = {}
    for node, component in rows(connected_components(nodes_df, edges_df)):
        actual.setdefault(component, set()).add(node)
    assert sorted(actual.values(), key=min) == expected
