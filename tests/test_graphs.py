"""Tests for the graph jobs, checked against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from ratinglake.entities import BUSINESS, USER
from ratinglake.network.groups import assign_communities, assign_components
from ratinglake.network.influence import page_rank
from ratinglake.network.links import FriendNetwork
from ratinglake.operators import communities
from ratinglake.quality.listings import cluster_duplicate_listings
from ratinglake.sources.dataset import Dataset
from tests.builders import make_long_id, records
from tests.comparing import assert_same_rows
from tests.metering import metered


def make_friend_network(spark, friends: dict[str, list[str] | None]) -> FriendNetwork:
    users = [
        {"user_id": user, "friends": ids and ", ".join(ids) or None}
        for user, ids in friends.items()
    ]
    return FriendNetwork.of(records(spark, USER, users))


def get_friend_edges(friends: dict[str, list[str] | None]) -> set[tuple[str, str]]:
    edges = {
        (src, dst) for src, friend_ids in friends.items() for dst in friend_ids or []
    }
    return {(src, dst) for src, dst in edges if dst in friends and dst != src}


def brute_force_connected_components(nodes, edges) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def modularity(edges, community_by_node: dict) -> float:
    edges = {frozenset(edge) for edge in edges}
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    internal_edge_count = sum(
        len({community_by_node[node] for node in edge}) == 1 for edge in edges
    )
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


@pytest.fixture(scope="module")
def friends() -> dict:
    """Return adjacency lists with a long chain, a hub, a directed cycle and users with no valid friend IDs."""
    chain = {f"c{n:03}": [f"c{n + 1:03}"] for n in range(120)}
    spokes = {f"f{n}": ["hub", "hub"] for n in range(40)}
    cycle = {src: [dst] for src, dst in pairwise("VWXYZV")}
    return (
        chain
        | spokes
        | cycle
        | {"hub": ["f1", "V"], "": ["é"], "é": None, "self": ["self", "nobody"]}
    )


def test_connected_components_match_brute_force(spark, friends, at_both_sizes):
    assert_same_rows(
        assign_components(make_friend_network(spark, friends)),
        brute_force_connected_components(friends, get_friend_edges(friends)),
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark, friends, as_if_large):
    users, size = list(friends), len(friends)
    adjacency = np.zeros((size, size))
    for src, dst in get_friend_edges(friends):
        adjacency[users.index(dst), users.index(src)] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact_ranks = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(size, 0.15)
    )
    assert_same_rows(
        page_rank(make_friend_network(spark, friends)),
        zip(users, exact_ranks.tolist()),
        tolerance=1e-3,
    )


def test_detects_planted_communities_regardless_of_data_layout(spark, request):
    friends = {
        f"{group}{n}": [f"{group}{m}" for m in range(n)]
        for group in "abcdef"
        for n in range(8)
    }
    for src_group, dst_group in pairwise("abcde"):
        friends[f"{src_group}0"].append(f"{dst_group}1")
    friends["loner"] = None
    assignments = assign_communities(make_friend_network(spark, friends)).collect()

    community_by_user = {row.user_id: row.community_id for row in assignments}
    assert modularity(get_friend_edges(friends), community_by_user) > 0.7
    assert_same_rows(
        assignments,
        brute_force_connected_components(friends, community_by_user.items()),
    )
    component_by_user = {
        node: min_id
        for node, min_id, _ in brute_force_connected_components(
            friends, get_friend_edges(friends)
        )
    }
    assert all(
        component_by_user[user] == component_by_user[min_id]
        for user, min_id in community_by_user.items()
    )

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        assign_communities(make_friend_network(spark, dict(reversed(friends.items())))),
        assignments,
    )


def test_detects_large_communities_in_high_degree_graph(spark):
    rng = random.Random(1)
    groups = [[f"{group}{n:03}" for n in range(500)] for group in "abc"]
    all_users = [user for group in groups for user in group]
    friends = {
        user: rng.sample(group, 36) + rng.sample(all_users, 4)
        for group in groups
        for user in group
    }
    expected = [(user, group[0], len(group)) for group in groups for user in group]
    assert_same_rows(assign_communities(make_friend_network(spark, friends)), expected)


def test_community_iterations_do_not_shuffle_user_ids_per_edge(
    spark, tmp_path, monkeypatch
):
    groups = [[make_long_id((group, n)) for n in range(25)] for group in range(3)]
    friends = {user: group for group in groups for user in group}
    original_settle = communities._settle
    all_metrics = []

    def settle_with_metrics(*args):
        with metered(spark, tmp_path / str(len(all_metrics))) as metrics:
            all_metrics.append(metrics)
            return original_settle(*args)

    monkeypatch.setattr(communities, "_settle", settle_with_metrics)
    expected = [(user, min(group), len(group)) for group in groups for user in group]
    assert_same_rows(assign_communities(make_friend_network(spark, friends)), expected)
    # Total shuffle size across all iterations must be less than one user ID per edge.
    assert (
        0
        < sum(metrics.shuffled_bytes for metrics in all_metrics)
        < sum(len(user) for user, _ in get_friend_edges(friends))
    )


def test_sample_communities_have_high_modularity(spark, sample_dir):
    network = FriendNetwork.of(Dataset(spark, sample_dir).users())
    community_by_user = dict(
        assign_communities(network).select("user_id", "community_id").collect()
    )
    assert modularity(network.listings.collect(), community_by_user) > 0.5


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def haversine_metres(left: dict, right: dict) -> float:
    lat1 = math.radians(left["latitude"])
    lat2 = math.radians(right["latitude"])
    half_delta_lon = math.radians(left["longitude"] - right["longitude"]) / 2
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin(half_delta_lon) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def generate_clustered_listings(seed: int) -> list[dict]:
    """Generate dense similar-name clusters at the antimeridian and pole, plus chains of small same-name clusters."""
    rng = random.Random(seed)
    jitter = rng.uniform
    listings = []
    for _ in range(150):
        name = "".join(rng.choices("abÉ😀", k=rng.choice([1, 2, 3, 5, 6, 7, 8, 9])))
        listings.append(
            (name, jitter(-0.002, 0.002), rng.choice([-1, 1]) * jitter(179.998, 180))
        )
    for _ in range(30):
        listings.append(
            (
                rng.choice(["Pole", " POLE ", "Polar"]),
                jitter(89.997, 90),
                jitter(-180, 180),
            )
        )
    for step in range(60):
        listings += [
            ("Kiosk", 40 + 0.00115 * step + jitter(0, 0.0004), 7 + jitter(0, 0.0004))
            for _ in range(4)
        ]
    return [
        {
            "business_id": f"b{rng.random()}",
            "name": name,
            "latitude": latitude,
            "longitude": longitude,
        }
        for name, latitude, longitude in listings
    ]


def test_duplicate_listing_clusters_match_brute_force(spark, at_both_sizes):
    listings = generate_clustered_listings(seed=2)
    matches = [
        (left["business_id"], right["business_id"])
        for left, right in combinations(listings, 2)
        if haversine_metres(left, right) <= 100
        and edit_distance(left["name"].strip().lower(), right["name"].strip().lower())
        <= 2
    ]
    name_edge_cases = [
        {"name": name, "latitude": 1.0, "longitude": 1.0}
        for name in (None, "", " ", "a")
    ]
    invalid_locations = [
        {"name": "Pole", "latitude": latitude, "longitude": 0.0}
        for latitude in (None, float("nan"), 90.0001)
    ]
    clusters_df = cluster_duplicate_listings(
        records(spark, BUSINESS, listings + name_edge_cases + invalid_locations)
    )
    assert_same_rows(
        clusters_df,
        brute_force_connected_components(
            {business_id for match in matches for business_id in match}, matches
        ),
    )
