"""Candidate pairs of accounts that follow only popular pages are pruned before the shuffle."""

import random

import numpy as np

from kithwork.graph import lookalikes
from tests.support import make_follows, rows


def test_popular_pages_yield_few_candidates(spark, monkeypatch):
    rng = random.Random(1)
    edges = [
        (user, -page) for user in range(4000) for page in rng.sample(range(1, 61), 10)
    ]
    follow_matrix = np.zeros((4000, 60), np.float32)
    follow_matrix[tuple(zip(*edges))] = 1
    overlap_counts = np.triu(follow_matrix @ follow_matrix.T, 1)
    expected = [
        (lo, hi, overlap_counts[lo, hi]) for lo, hi in np.argwhere(overlap_counts >= 8)
    ]

    original_overlaps = lookalikes._overlaps
    candidate_counts = []

    def spy_on_overlaps(candidates, page_sets):
        candidate_counts.append(candidates.count())
        return original_overlaps(candidates, page_sets)

    monkeypatch.setattr(lookalikes, "_overlaps", spy_on_overlaps)
    result = lookalikes.lookalike_followers(make_follows(spark, edges))
    assert rows(result.drop("similarity")) == expected != []
    # Prefix filtering on the rarest pages alone would yield nearly 900,000 candidate pairs.
    assert candidate_counts[0] < 1000
