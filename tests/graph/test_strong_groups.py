"""The highest-degree user's strongly connected component is found first, at low shuffle cost."""

import random
from itertools import permutations

from kithwork.files.scratch import MaterializedTable
from kithwork.graph.groups import strong_groups
from tests.graph import brute_force
from tests.support import make_follows, rows, get_shuffle_file_sizes


def test_giant_component_shuffles_few_bytes_per_link(spark, no_broadcast, monkeypatch):
    rng, users = random.Random(0), range(20_000)
    links = {(user, (user + 1) % len(users)) for user in users}
    links |= {(user, rng.choice(users)) for user in users for _ in range(6)}
    files_before = get_shuffle_file_sizes(spark)
    file_sizes = {}
    original_replace = MaterializedTable.replace

    def replace_and_record_shuffle_sizes(*args, **metrics):
        original_replace(*args, **metrics)
        file_sizes.update(get_shuffle_file_sizes(spark))

    monkeypatch.setattr(MaterializedTable, "replace", replace_and_record_shuffle_sizes)
    result = rows(strong_groups(make_follows(spark, links)))
    assert result == [(user, 0, len(users)) for user in users]
    bytes_per_link = sum(
        size for name, size in file_sizes.items() if name not in files_before
    ) / len(links)
    assert bytes_per_link < 100


def test_handles_highest_degree_user_outside_any_cycle(spark):
    links = {(follower, 0) for follower in range(1, 30)} | {(0, 40)}
    for clique in ([1, 2, 3], [4, 5], [40, 41], [50, 51], [60, 61]):
        links |= set(permutations(clique, 2))
    assert rows(
        strong_groups(make_follows(spark, links))
    ) == brute_force.strongly_connected_components(links)
