"""Recommendations after batches of changes against those of a full run."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from corpusflow.operators import graph as G

from conftest import rows


@pytest.mark.parametrize("hub_size", [5, 1000])
def test_wanted_users_get_the_same_candidates_as_in_a_full_run(spark, hub_size):
    draw = random.Random(5)
    edges = spark.createDataFrame([(a, b) for a in range(40) for b in {*draw.sample(range(40), 3), a % 3} if a != b], "user_id long, friend_id long")
    wanted = spark.createDataFrame([(k,) for k in range(0, 45, 4)], "user_id long")
    full = G.best_candidates(edges, 4, hub_size)
    assert rows(G.best_candidates(edges, 4, hub_size, wanted)) == rows(full.where("user_id % 4 = 0"))
