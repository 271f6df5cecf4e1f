"""Link ranks against the same equations solved as a dense system."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators.graphs import link_ranks
from quarry.plans import tennis


def solved(ids, links, damping=0.85):
    n = len(ids)
    at = {x: i for i, x in enumerate(ids)}
    m = np.zeros((n, n))
    for (source, target), weight in links.items():
        m[at[target], at[source]] = weight
    sent = m.sum(axis=0)
    m = np.where(sent > 0, m / np.where(sent > 0, sent, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))))


def check(rows, want):
    assert len(rows) == len(want) and sum(r[1] for r in rows) == pytest.approx(1)
    for node, rank in rows:
        assert rank == pytest.approx(want[node], rel=1e-3)


@pytest.mark.parametrize("seed", [0, 1])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    ids = [f"n{i}" for i in range(30)]
    links = [(rng.choice(ids[5:]), rng.choice(ids[: 20 + 10 * seed]), rng.randint(1, 3)) for _ in range(60)]
    # A slow ring, and a pair that only knows each other.
    links += [(a, b, 5) for a, b in zip(ids[6:12], ids[7:12] + ids[6:7])] + [("n28", "n29", 9), ("n29", "n28", 9)]
    weights = Counter()
    for source, target, weight in links:
        weights[source, target] += weight
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    ranks = link_ranks(nodes, spark.createDataFrame(links, "source string, target string, weight int"))
    check(ranks.collect(), solved(ids, weights))


def test_no_links_and_no_nodes(spark):
    nodes, links = spark.range(4), spark.createDataFrame([], "source bigint, target bigint, weight int")
    assert {r["rank"] for r in link_ranks(nodes, links).collect()} == {0.25}
    assert link_ranks(nodes.limit(0), links).collect() == []


def test_player_prestige(spark, sf001):
    losses, ids = Counter(), set()
    for m in tennis.load_matches(spark, sf001).collect():
        ids |= {m.winner_id, m.loser_id}
        losses[m.loser_id, m.winner_id] += m.winner_id != m.loser_id
    check(tennis.player_prestige(spark, sf001).collect(), solved(sorted(ids), losses))
