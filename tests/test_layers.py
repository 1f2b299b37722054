"""Groups and waves of random directed graphs with loops, against a plain search."""

import random

import pytest

from lineloom.operators.layers import waves


def plain_waves(nodes, links):
    links = {(a, b) for a, b in links if a in nodes and b in nodes}
    reach = {n: {n} for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                changed = True
    group = {n: min(m for m in reach[n] if n in reach[m]) for n in nodes}
    wave = {n: 1 for n in nodes}
    for _ in nodes:
        for a, b in links:
            if group[a] != group[b]:
                wave[group[b]] = max(wave[group[b]], wave[group[a]] + 1)
    members = list(group.values())
    return {(n, wave[group[n]], group[n], members.count(group[n])) for n in nodes}


@pytest.mark.parametrize("seed, n, m", [(1, 30, 35), (2, 40, 44), (3, 25, 60), (4, 12, 0)])
def test_random_graphs(spark, seed, n, m):
    pick = random.Random(seed)
    nodes = [f"n{i}" for i in range(n)]
    links = [(pick.choice([*nodes, "unlisted"]), pick.choice(nodes)) for _ in range(m)]
    found = waves(spark.createDataFrame([(x,) for x in nodes], "node string"), spark.createDataFrame(links, "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == plain_waves(set(nodes), links)


def test_loops_in_a_row_and_a_long_path(spark):
    # Two loops, one behind the other, and a path of eight nodes between and after them.
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "d"), ("a", "a")] + [(f"{i}", f"{i + 1}") for i in range(7)]
    nodes = {x for link in links for x in link}
    found = waves(spark.createDataFrame([(x,) for x in nodes], "node string"), spark.createDataFrame(links, "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == plain_waves(nodes, links)
