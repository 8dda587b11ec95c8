"""Influence scores against an exact solution of the same equations."""

import random

import numpy as np

from matchpulse.operators.influence import influence


def exact(links, damping=0.85):
    users = sorted({u for link in links for u in link})
    at = {u: i for i, u in enumerate(users)}
    n = len(users)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[at[b], at[a]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n)), strict=True))


def test_influence_is_within_a_thousandth(spark):
    luck = random.Random(4)
    links = {(f"u{luck.randrange(60)}", f"u{int(luck.random() ** 3 * 60)}") for _ in range(150)}
    links |= {("a", "b"), ("b", "a"), *((f"fan{i}", "a") for i in range(40))}  # a hub in a cycle settles last
    links = {(a, b) for a, b in links if a != b}
    got = influence(spark.createDataFrame(sorted(links), "reposter string, author string")).collect()
    expected = exact(links)
    assert {r.user_id for r in got} == set(expected) and abs(sum(r.influence for r in got) - 1) < 1e-9
    assert all(abs(r.influence / expected[r.user_id] - 1) < 1e-3 for r in got)
    assert {r.user_id: r.reposters for r in got} == {u: sum(b == u for _, b in links) for u in expected}


def test_no_links_give_no_users(spark):
    assert influence(spark.createDataFrame([], "reposter string, author string")).count() == 0
