"""Compare graph algorithms with brute force on dense communities, a hub, a long chain, a ring and isolated users."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import gcd

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from shopreach.models.relational import user_friends
from shopreach.models.shop import Shop
from shopreach.session import changed_settings
from shopreach.social import targeting
from shopreach.social.communities import detect_communities
from shopreach.social.components import components
from shopreach.social.distances import find_nearest_source
from shopreach.social.influence import influence
from shopreach.social.network import FriendGraph
from shopreach.social.triangles import count_triangles
from tests.support import assert_rows_equal, expected_rows, make_df

COMMUNITIES = [range(start, start + 12) for start in range(0, 240, 12)]
HUB_USER = 999
CHAIN = range(1000, 1300)
RING = range(2000, 2040)
ISOLATED_PAIR = [3001, 3000]
ISOLATED_USERS = [-4, 4000]
USERS = [*range(240), HUB_USER, *CHAIN, *RING, *ISOLATED_PAIR, *ISOLATED_USERS]


def make_raw_edges():
    rng = random.Random(5)
    pairs = [
        pair
        for community in COMMUNITIES
        for pair in combinations(community, 2)
        if rng.random() < 0.6
    ]
    pairs += [rng.sample(range(240), 2) for _ in range(60)]
    pairs += [(HUB_USER, user) for user in range(240)]
    pairs += [
        *pairwise([0, *CHAIN]),
        *pairwise([*RING, RING[0]]),
        ISOLATED_PAIR,
        ISOLATED_PAIR[::-1],
    ]
    return [*map(tuple, pairs), (4000, 4000), (4000, None), (4000, 777777), (777777, 1)]


def make_network(spark, users, pairs):
    friendships = user_friends(make_df(spark, "a bigint, b bigint", pairs))
    return FriendGraph(
        {
            "users": make_df(spark, "user_id bigint", zip(users)),
            "user_friends": friendships,
        },
        block_size=50,
    )


@pytest.fixture(scope="module")
def network(spark):
    return make_network(spark, USERS, make_raw_edges())


@pytest.fixture(scope="module")
def friends():
    adjacency = {user: set() for user in USERS}
    for a, b in make_raw_edges():
        if a != b and a in adjacency and b in adjacency:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(source, friends):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in friends[user] - distances.keys():
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def modularity(community_by_user, edges):
    volumes = Counter(community_by_user[a] for a, _ in edges)
    internal_edge_count = sum(
        community_by_user[a] == community_by_user[b] for a, b in edges
    )
    return internal_edge_count / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )


def test_connected_components_match_bfs(network, friends):
    reachable = {user: shortest_path_lengths(user, friends) for user in USERS}
    assert_rows_equal(
        components(network),
        [(user, min(members), len(members)) for user, members in reachable.items()],
    )


def test_distances_are_exact_on_long_chain_and_ladder_graphs(spark, friends):
    sources = [5, 17, 1200, 2003, 2023, 4000]
    distances = {source: shortest_path_lengths(source, friends) for source in sources}
    expected = [
        (
            user,
            *min(
                (
                    (hops[user], source)
                    for source, hops in distances.items()
                    if user in hops
                ),
                default=(None, None),
            ),
        )
        for user in USERS
    ]
    assert max(row[1] or 0 for row in expected) > 90

    ladder = range(5000, 5200)
    expected += [(user, i // 2 + i % 2, ladder[0]) for i, user in enumerate(ladder)]
    pairs = [
        *make_raw_edges(),
        *zip(ladder, ladder[2:]),
        *zip(ladder[::2], ladder[1::2]),
    ]
    sources_df = make_df(spark, "user_id bigint", zip([*sources, ladder[0]]))
    assert_rows_equal(
        find_nearest_source(make_network(spark, [*USERS, *ladder], pairs), sources_df),
        expected,
    )


def test_influence_matches_exact_pagerank_within_tolerance(network, friends):
    links = np.array(
        [
            [user in friends[other] or not friends[other] for other in USERS]
            for user in USERS
        ]
    )
    transition_matrix = links / links.sum(axis=0)
    solution = np.linalg.solve(
        np.eye(len(USERS)) - 0.85 * transition_matrix, np.full(len(USERS), 0.15)
    )
    ranks = {row.user_id: row for row in influence(network).collect()}
    assert [ranks[user].friend_count for user in USERS] == [
        len(friends[user]) for user in USERS
    ]
    assert [ranks[user].influence for user in USERS] == pytest.approx(
        solution, rel=0.009
    )


def test_triangle_counts_match_brute_force(network, friends):
    expected = []
    for user, neighbours in friends.items():
        is_closed = [b in friends[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (
                user,
                len(neighbours),
                sum(is_closed),
                sum(is_closed) / max(len(is_closed), 1),
            )
        )
    assert_rows_equal(count_triangles(network), expected)


def test_communities_approach_ground_truth_modularity_regardless_of_partitioning(
    spark, network, friends
):
    rows = detect_communities(network).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.community_id].append(row.user_id)
    assert_rows_equal(
        rows,
        [
            (user, len(friends[user]), min(ids), len(ids))
            for ids in members.values()
            for user in ids
        ],
    )
    assert len(rows) == len(USERS)
    assert all(
        shortest_path_lengths(min_id, friends).keys() >= set(ids)
        for min_id, ids in members.items()
    )

    edges = [(user, friend) for user in USERS for friend in friends[user]]
    ground_truth = {
        user: user // 12 if user < 240 else 100 + user // 50 for user in USERS
    }
    assert modularity(
        {row.user_id: row.community_id for row in rows}, edges
    ) > 0.9 * modularity(ground_truth, edges)
    with changed_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_rows_equal(detect_communities(network), rows)


def test_community_detection_converges_on_cliques(spark):
    cliques = [
        pair for start in (0, 40) for pair in combinations(range(start, start + 40), 2)
    ]
    pairs = make_df(spark, "user_id_1 bigint, user_id_2 bigint", [*cliques, (0, 40)])
    detected = detect_communities(
        FriendGraph({"users": spark.range(80).toDF("user_id"), "user_friends": pairs})
    )
    assert_rows_equal(
        detected.select("user_id", "community_id"),
        [(user, user // 40 * 40) for user in range(80)],
    )


@pytest.mark.parametrize(
    "circle_size, friends_each, noise", [(100, 8, 0.25), (25, 4, 0.3)]
)
def test_communities_approach_ground_truth_modularity_on_sparse_noisy_graphs(
    spark, circle_size, friends_each, noise
):
    rng, size = random.Random(3), 1_000

    def sample_friend(user):
        community_member = user - user % circle_size + rng.randrange(circle_size)
        return rng.randrange(size) if rng.random() < noise else community_member

    pairs = [
        (user, sample_friend(user))
        for user in range(size)
        for _ in range(friends_each // 2)
    ]
    graph = make_network(spark, range(size), pairs)
    detected = dict(
        detect_communities(graph).select("user_id", "community_id").collect()
    )
    edges = graph.edges.collect()
    assert modularity(detected, edges) > 0.85 * modularity(
        {user: user // circle_size for user in range(size)}, edges
    )


def test_communities_of_a_realistic_graph_have_high_modularity(spark, sample_shop):
    detected = detect_communities(FriendGraph(Shop(spark, sample_shop).tables)).select(
        "user_id", "community_id"
    )
    assert (
        modularity(dict(detected.collect()), expected_rows("friendships", sample_shop))
        > 0.7
    )


def test_ranking_by_hub_set_preserves_recommendations(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    recs = targeting.recommend_from_friends(
        FriendGraph(shop.tables), shop.actions, copies_per_row=2
    )
    assert_rows_equal(
        recs, expected_rows("friend_product_recommendations", sample_shop)
    )


def test_recommendations_avoid_join_explosion_for_hubs_with_many_purchases(spark):
    """Hub ``h`` is a friend of every ``h``-th user and bought every ``h``-th product. User 6 already bought product 0."""
    size = 30_000
    multiples = (
        spark.range(size)
        .withColumn("hub", explode(lit([1, 2, 3])))
        .filter("id % hub = 0")
    )
    multiples = multiples.select(col("hub").cast("bigint"), "id")
    friendships = user_friends(multiples.filter("id > 3"))
    graph = FriendGraph(
        {"users": spark.range(size).toDF("user_id"), "user_friends": friendships}
    )
    purchases = multiples.union(spark.sql("SELECT 6, 0")).toDF("user_id", "product_id")
    recs = targeting.recommend_from_friends(
        graph, purchases.withColumn("event_type", lit("purchase"))
    ).collect()

    def build_expected(user):
        step = gcd(user, 6)
        return [
            (user, i + 1, (i + (user == 6)) * step, {1: 1, 6: 3}.get(step, 2))
            for i in range(5)
        ]

    assert sorted(row for row in recs if row.user_id > 3) == [
        row for user in range(4, size) for row in build_expected(user)
    ]
