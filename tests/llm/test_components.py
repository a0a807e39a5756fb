"""Connected components of links between documents."""

from __future__ import annotations

import random

from tablewright.llm.components import closer_to_lowest, connected_components


def lowest_reachable(links):
    found = {node: node for link in links for node in link}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def test_chains_stars_and_lone_nodes(spark):
    pick = random.Random(3)
    names = pick.sample(range(-1000, 1000), 300)
    links = list(zip(names[:100], names[1:101]))  # a chain in no order
    links += [(k, k + 1) for k in range(2000, 2060)]  # a chain in order
    links += [(names[110], other) for other in names[111:200]] + [(names[150], names[110])]
    links += [(names[201], names[201])] + [tuple(pick.sample(names[210:], 2)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == lowest_reachable(links)


def test_a_round_has_few_shuffles_and_no_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "node long, low long")
    plan = closer_to_lowest(links)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 3 and "Join" not in plan, plan
