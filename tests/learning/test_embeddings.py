"""Training embeddings uses little more disk space than the vectors themselves."""

import random

import numpy as np

from kithwork.graph import edges
from kithwork.learning.embeddings import user_embeddings
from tests.support import make_activity, make_follows, rows, get_shuffle_file_sizes

N_USERS = 2000


def network(spark):
    rng = random.Random(0)
    links = [
        (user, rng.randrange(N_USERS)) for user in range(N_USERS) for _ in range(3)
    ]
    return make_follows(spark, links), make_activity(
        spark, [(user, 0) for user in range(N_USERS)]
    )


def test_shuffle_files_do_not_accumulate_across_iterations(spark):
    files_before = get_shuffle_file_sizes(spark)
    vectors = user_embeddings(*network(spark))
    remaining_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in files_before
    )
    assert vectors.count() == N_USERS
    assert remaining_bytes < N_USERS * 32 * 8


def test_embeddings_are_independent_of_edge_partitioning(spark, monkeypatch):
    baseline = dict(rows(user_embeddings(*network(spark), size=4, steps=2)))
    monkeypatch.setattr(edges, "_BYTES_PER_SIDE", 70_000)
    partitioned = dict(rows(user_embeddings(*network(spark), size=4, steps=2)))
    assert list(partitioned) == list(baseline)
    np.testing.assert_allclose(
        list(partitioned.values()), list(baseline.values()), atol=1e-7
    )
