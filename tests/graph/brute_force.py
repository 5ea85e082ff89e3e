"""Single-machine reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def clean_links(edges):
    return {(a, b) for a, b in edges if a is not None and b is not None and a != b}


def build_adjacency(links):
    adjacency = defaultdict(set)
    for a, b in links:
        adjacency[a].add(b)
    return adjacency


def reverse_links(links):
    return {(b, a) for a, b in links}


def get_users(links):
    return sorted({user for link in links for user in link})


def bfs_distances(adjacency, source, limit=None):
    distances, frontier, hops = {source: 0}, {source}, 0
    while frontier and hops != limit:
        hops += 1
        frontier = {
            b for a in frontier for b in adjacency.get(a, ())
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def page_rank(links):
    users = get_users(links)
    if not users:
        return {}
    index = {user: i for i, user in enumerate(users)}
    n = len(users)
    following = build_adjacency(links)
    transition = np.zeros((n, n))
    for user in users:
        targets = [index[followee] for followee in following[user]] or list(range(n))
        transition[targets, index[user]] = 1 / len(targets)
    return dict(
        zip(users, np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n)))
    )


def attention_scores(links, seeds, n_iterations=10):
    following = build_adjacency(links)
    scores = {seed: 1 / len(seeds) for seed in seeds}
    for _ in range(n_iterations):
        next_scores, teleport_mass = Counter(), 0
        for user, score in scores.items():
            teleport_mass += 0.15 * score if following[user] else score
            for followee in following[user]:
                next_scores[followee] += 0.85 * score / len(following[user])
        for seed in seeds:
            next_scores[seed] += teleport_mass / len(seeds)
        scores = dict(next_scores)
    return scores


def _summarize_components(users, find_component):
    summaries = {}
    for user in sorted(users):
        if user not in summaries:
            members = find_component(user)
            summaries.update(
                {member: (member, user, len(members)) for member in members}
            )
    return sorted(summaries.values())


def connected_components(links, users):
    adjacency = build_adjacency(links | reverse_links(links))
    return _summarize_components(
        users, lambda user: bfs_distances(adjacency, user).keys()
    )


def strongly_connected_components(links):
    forward = build_adjacency(links)
    backward = build_adjacency(reverse_links(links))
    return _summarize_components(
        get_users(links),
        lambda user: bfs_distances(forward, user).keys()
        & bfs_distances(backward, user).keys(),
    )


def hops_to_top_owner(links):
    if not links:
        return []
    following = build_adjacency(links)
    followers = build_adjacency(reverse_links(links))
    hops = bfs_distances(
        followers, min(followers, key=lambda user: (-len(followers[user]), user))
    )

    def get_next_hop(user):
        candidates = (
            other for other in following[user] if hops.get(other) == hops[user] - 1
        )
        return min(candidates, default=None) if user in hops else None

    return [(user, hops.get(user), get_next_hop(user)) for user in get_users(links)]


def core_numbers(links):
    adjacency = build_adjacency(links | reverse_links(links))
    degrees = {user: len(neighbors) for user, neighbors in adjacency.items()}
    cores = {}
    k = 0
    while degrees:
        user = min(degrees, key=degrees.get)
        cores[user] = k = max(k, degrees.pop(user))
        for neighbor in adjacency[user] & degrees.keys():
            degrees[neighbor] -= 1
    return sorted((user, len(adjacency[user]), core) for user, core in cores.items())


def count_triangles(links):
    adjacency = build_adjacency(links | reverse_links(links))
    counts = {
        user: sum(len(neighbors & adjacency[v]) for v in neighbors) // 2
        for user, neighbors in adjacency.items()
    }
    return sorted((user, len(adjacency[user]), count) for user, count in counts.items())


def find_similar_pairs(links, threshold=Fraction(3, 5), min_links=10):
    page_sets = sorted(
        (a, pages)
        for a, pages in build_adjacency(links).items()
        if len(pages) >= min_links
    )
    return [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(page_sets, 2)
        if len(x & y) * threshold.denominator >= len(x | y) * threshold.numerator
    ]


def modularity(links, community):
    mutual = links & reverse_links(links)
    volumes = Counter(community[a] for a, _ in mutual)
    n_internal = sum(community[a] == community[b] for a, b in mutual)
    return n_internal / len(mutual) - sum(
        (volume / len(mutual)) ** 2 for volume in volumes.values()
    )
