"""Connected components and groups of near points against plain Python."""
import random

import pytest

from skygrid.operators.clusters import near_groups
from skygrid.operators.components import connected_components, contraction_steps


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_a_long_chain_takes_few_rounds(spark):
    chain = spark.range(1000).selectExpr("id a", "id + 1 b")
    assert len(contraction_steps(chain)) <= 15


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert found == smallest_reachable(linked, links)
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


@pytest.mark.parametrize("scale", [1.0, 6.0])
def test_groups_of_near_points(spark, scale):
    """Crowded and thin points, some on a coarse grid, made up for the test."""
    draw = random.Random(4)
    points = [(i, draw.gauss(0, scale), draw.gauss(0, scale)) for i in range(400)]
    points += [(400 + i, round(draw.uniform(-9, 9)) / 2, round(draw.uniform(-9, 9)) / 2) for i in range(300)]
    near = [(p[0], q[0]) for p in points for q in points if abs(p[1] - q[1]) <= 0.5 and abs(p[2] - q[2]) <= 0.5]
    found = near_groups(spark.createDataFrame(points, "n long, px double, py double"), "n", "px", "py", 0.5).collect()
    assert len(found) == len(points)
    assert {r.n: r.group_id for r in found} == smallest_reachable([p[0] for p in points], near)
