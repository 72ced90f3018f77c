"""Test graph jobs against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mealmart.graphs import (
    influence,
    markets,
    menu_pairs,
    network,
    queries,
    shared_customers,
)
from mealmart.graphs.components import find_component_roots
from mealmart.operators.frames import create_local_df
from mealmart.sources.snapshot import Snapshot
from tests.support.comparison import assert_same_rows


def make_visits_df(spark, orders):
    return network.visits(create_local_df(spark, orders, "user_id bigint, r_id bigint"))


def collect_identified_orders(spark, data_dir):
    rows = Snapshot(spark, data_dir).orders.select("user_id", "r_id").dropna().collect()
    return [tuple(row) for row in rows]


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def exact_pagerank(orders):
    users, restaurants = (sorted({order[side] for order in orders}) for side in (0, 1))
    counts = np.zeros((len(users), len(restaurants)))
    row_index, col_index = (
        {key: n for n, key in enumerate(keys)} for keys in (users, restaurants)
    )
    for user_id, r_id in orders:
        counts[row_index[user_id], col_index[r_id]] += 1
    transition = (counts / counts.sum(axis=1, keepdims=True)).T @ (
        counts / counts.sum(axis=0)
    )
    size = len(restaurants)
    return dict(
        zip(
            restaurants,
            np.linalg.solve(np.eye(size) - 0.85 * transition, np.full(size, 0.15)),
        )
    )


def bipartite_modularity(orders, members):
    market_by_node = {
        (row.member_type, row.member_id): row.market_id for row in members
    }
    edges = [
        (market_by_node["user", user_id], market_by_node["restaurant", r_id])
        for user_id, r_id in orders
    ]
    user_degree = Counter(src for src, _ in edges)
    restaurant_degree = Counter(dst for _, dst in edges)
    intra_market_share = sum(src == dst for src, dst in edges) / len(edges)
    return (
        intra_market_share
        - sum(user_degree[label] * restaurant_degree[label] for label in user_degree)
        / len(edges) ** 2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("roamer_threshold", [0, 5, 40, 1000])
def test_nearest_neighbours_are_exact_for_any_degree_threshold(spark, roamer_threshold):
    rng = random.Random(2)
    degrees = [120, 120, 110, 60, 30, 30, 20, 10, 10] + [3, 2, 1, 1] * 30
    orders = [
        (u, r)
        for u, degree in enumerate(degrees)
        for r in rng.sample(range(120), degree)
    ]
    customers = defaultdict(set)
    for user_id, r_id in orders:
        customers[r_id].add(user_id)

    expected = []
    for r_id, users in customers.items():
        scored = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_id,
                len(users & other_users),
            )
            for other_id, other_users in customers.items()
            if other_id != r_id and len(users & other_users) >= 2
        )
        expected += [
            (r_id, n + 1, o, k, -score) for n, (score, o, k) in enumerate(scored[:5])
        ]
    visits = make_visits_df(spark, orders + orders[:50] + [(None, 1), (1, None)])
    actual = shared_customers.find_nearest_neighbours(
        visits, roamer_threshold=roamer_threshold
    )
    assert_same_rows(actual, expected)


def test_high_degree_candidate_pairs_are_bounded_and_unique(spark, monkeypatch):
    rng = random.Random(4)
    n_restaurants = 2000
    candidates = []
    orders = [
        (u, r)
        for u in range(30)
        for r in rng.sample(range(n_restaurants), n_restaurants // 3)
    ]
    generate_candidates = shared_customers.roamer_candidates

    def record_candidates(*args):
        candidates_df = generate_candidates(*args)
        candidates.extend(candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(shared_customers, "roamer_candidates", record_candidates)
    n_eligible = sum(size >= 2 for size in Counter(r_id for _, r_id in orders).values())
    assert (
        shared_customers.find_nearest_neighbours(make_visits_df(spark, orders)).count()
        == 5 * n_eligible
    )
    assert len(set(candidates)) == len(candidates) <= 5 * n_restaurants


def test_fully_connected_customers_do_not_cause_pair_explosion(spark):
    n_restaurants = 100_000
    orders = spark.range(2 * n_restaurants).selectExpr(
        "id % 2 as user_id", "id div 2 as r_id"
    )
    neighbours = shared_customers.find_nearest_neighbours(network.visits(orders))
    assert (
        neighbours.where("other_r_id <= 5 and overlap = 1").count() == 5 * n_restaurants
    )


@pytest.mark.usefixtures("as_if_large")
def test_similar_menus_match_brute_force_jaccard(spark):
    rng = random.Random(3)
    menus = {}
    for size in [4, 5, 5, 8, 9, 10, 20, 45, 100]:
        base_menu = {0, 1, 2, *rng.sample(range(3, 400), size - 3)}
        for _ in range(12):
            sampled_dishes = rng.sample(
                sorted(base_menu), size - rng.randint(0, size // 5 + 1)
            )
            menus[len(menus)] = {
                *sampled_dishes,
                *rng.sample(range(400), rng.randint(0, 1)),
            }

    eligible_menus = [
        (r_id, dishes) for r_id, dishes in menus.items() if len(dishes) >= 5
    ]
    expected = [
        (r_id, other_id, len(a & b), len(a & b) / len(a | b))
        for (r_id, a), (other_id, b) in itertools.combinations(eligible_menus, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert {0.8, 1.0} <= {similarity for *_, similarity in expected}
    entries = [(r_id, f"fd{dish}") for r_id, dishes in menus.items() for dish in dishes]
    menu = create_local_df(spark, entries + entries[::7], "r_id bigint, f_id string")
    assert_same_rows(menu_pairs.find_similar_menus(menu), expected)


def test_long_chain_and_large_star_each_form_one_component(spark):
    nodes = random.Random(4).sample(range(-5000, 5000), 1500)
    chain, star = nodes[:1000], nodes[1000:]
    edges = [*itertools.pairwise(chain), *((star[0], node) for node in star)]
    roots = find_component_roots(
        create_local_df(spark, edges + edges[:9], "a bigint, b bigint")
    )
    expected = reference_connected_components(nodes, edges)
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_linked_listings_match_reference_components(spark, data_dir):
    listings = Snapshot(spark, data_dir).restaurants.collect()
    ids_by_match_key = defaultdict(list)
    for row, column in itertools.product(listings, ("lic_no", "link", "address")):
        value = (row[column] or "").strip(" ")
        if value and (column != "lic_no" or set(value) & set("0123456789")):
            ids_by_match_key[column, value].append(row.id)
    edges = [
        edge for ids in ids_by_match_key.values() for edge in itertools.pairwise(ids)
    ]
    roots = reference_connected_components([row.id for row in listings], edges)
    sizes = Counter(roots.values())
    expected = [(r_id, root, sizes[root]) for r_id, root in roots.items()]
    assert_same_rows(queries.linked_listings(spark, data_dir), expected)


def test_influence_matches_exact_pagerank_within_tolerance(spark, data_dir):
    orders = collect_identified_orders(spark, data_dir)
    rows = queries.restaurant_influence(spark, data_dir).collect()
    assert {row.r_id: row.n_orders for row in rows} == Counter(
        r_id for _, r_id in orders
    )
    actual = {row.r_id: row.influence for row in rows}
    assert actual == pytest.approx(exact_pagerank(orders), rel=0.008)


def test_influence_converges_on_hub_with_slowly_mixing_tail(spark):
    hub = [(user_id, r_id) for user_id in range(1, 400) for r_id in [0] * 9 + [user_id]]
    tail = [(n, r_id) for n in range(400, 440) for r_id in [n - 1] + [n] * (n - 399)]
    orders = hub + tail + [(999, 999)]
    rows = influence.compute_restaurant_influence(
        make_visits_df(spark, orders)
    ).collect()
    actual = {row.r_id: row.influence for row in rows}
    assert actual == pytest.approx(exact_pagerank(orders), rel=0.008)


def test_each_member_is_assigned_one_market(spark, data_dir, sample_dir):
    orders = collect_identified_orders(spark, data_dir)
    members = queries.delivery_markets(spark, data_dir).collect()
    counts = Counter(
        node for user, r_id in orders for node in (("user", user), ("restaurant", r_id))
    )
    assert_same_rows(
        [row[:3] for row in members], [(*node, n) for node, n in counts.items()]
    )
    assert all(row.market_id is not None for row in members)
    if data_dir == sample_dir:
        assert bipartite_modularity(orders, members) >= 0.8


def test_detects_planted_markets_despite_global_hub(spark):
    rng = random.Random(5)
    orders = [
        (u, u // 30 * 10 + rng.randrange(10)) for u in range(240) for _ in range(12)
    ]
    orders += [(user_id, -1) for user_id in range(240) for _ in range(6)]
    actual = defaultdict(set)
    for row in markets.detect_delivery_markets(make_visits_df(spark, orders)).collect():
        if row.member_type == "restaurant" and row.member_id >= 0:
            actual[row.market_id].add(row.member_id)
    assert sorted(map(sorted, actual.values())) == [
        list(range(n, n + 10)) for n in range(0, 80, 10)
    ]
