import itertools
import random

from smeltline.operators.graph import connected_components
from tests.comparing import assert_same_rows


def test_finds_chain_star_and_cycle_components(frame):
    chain = random.Random(7).sample(range(100), 100)
    star = range(200, 260)
    cycle = [300, 301, 302, 300]
    edges = [
        *itertools.pairwise(chain),
        *((230, n) for n in star),
        *itertools.pairwise(cycle),
    ]
    actual = connected_components(
        frame("a int, b int", [*edges, *edges, (400, 400), (401, None)])
    )
    expected = [
        (n, min(nodes))
        for nodes in (chain, star, cycle)
        for n in nodes
        if n != min(nodes)
    ]
    assert_same_rows(actual, expected)


def test_empty_graph_returns_no_rows(frame):
    assert_same_rows(connected_components(frame("a string, b string", [])), [])
