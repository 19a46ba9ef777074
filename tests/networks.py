"""Synthetic cast generators and plain Python reference implementations for graph tests."""

import random
from collections import Counter, defaultdict
from itertools import permutations


def make_community_casts(num_communities=8, titles_per_community=25, seed=5):
    """Generate casts from communities of 20 actors named ``t<community>-<actor>``.

    Some casts add an actor from a random community, and about a third include the hub actor ``Star``.
    """
    rng, casts = random.Random(seed), []
    for community in range(num_communities):
        for _ in range(titles_per_community):
            cast = [
                f"t{community}-{actor:02}"
                for actor in rng.sample(range(20), rng.randint(3, 6))
            ]
            cast += ["Star"] * (rng.random() < 1 / 3)
            cast += [f"t{rng.randrange(num_communities)}-{rng.randrange(20):02}"] * (
                rng.random() < 0.15
            )
            casts.append(cast)
    return casts


def make_chain_casts(length, start="c0"):
    names = [start, *[f"c{i}" for i in range(1, length + 1)]]
    return [list(pair) for pair in zip(names, names[1:], strict=False)]


def make_edge_case_casts():
    """Return casts that cover graph edge cases.

    Includes null and empty casts, an isolated actor, a disconnected component with duplicate
    casts and names, and a large cast.
    """
    large_cast = [f"extra{i:02}" for i in range(45)]
    disconnected_casts = [
        ["Isle", "\U00010330l", "Isle", ""],
        ["Ａmy", "Isle"],
        ["Isle", "Ａmy"],
    ]
    return [
        None,
        [""],
        ["Loner"],
        ["Loner", "Loner"],
        *disconnected_casts,
        [*large_cast, "Star"],
        large_cast[:20],
    ]


def compute_edge_weights(casts):
    """Return the number of casts each actor shares with each partner."""
    weights = defaultdict(Counter)
    for cast in casts:
        names = set(cast or []) - {""}
        for name in names:
            weights.setdefault(name, Counter())
        for actor, partner in permutations(names, 2):
            weights[actor][partner] += 1
    return dict(weights)


def shortest_path_lengths(weights, source):
    distances, queue = {source: 0}, [source]
    for actor in queue:
        for partner in weights[actor].keys() - distances.keys():
            distances[partner] = distances[actor] + 1
            queue.append(partner)
    return distances
