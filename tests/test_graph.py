"""Tests for property graph tables, and for graph operators against brute-force references."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tallyhouse.jobs import graph
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import compute_centrality, generate_member_pairs
from tests.support import assert_rows, list_parquet_files

DETAILS = "game_id player_id team_abbreviation pts"


@pytest.fixture(scope="module")
def groups():
    """Return overlapping groups, including one with most members and one with a single member."""
    rng = random.Random(7)
    members = [*range(-70, 70), 2**40]
    small_groups = [rng.sample(members, rng.randint(2, 6)) for _ in range(40)]
    return dict(enumerate([rng.sample(members, 90), [999], *small_groups]))


@pytest.fixture
def memberships(frame, groups):
    rows = [(group, member) for group, members in groups.items() for member in members]
    return frame("g bigint, m bigint", rows)


def test_tiling_generates_each_pair_once(groups, memberships, as_if_large):
    pairs_df = generate_member_pairs(memberships, "g", "m", tile_size=8).select(
        "g", "right.m", "left.m"
    )
    expected = [
        (g, *pair) for g in groups for pair in combinations(sorted(groups[g]), 2)
    ]
    assert_rows(pairs_df, expected)


def test_centrality_matches_brute_force_pagerank(groups, memberships):
    weights = Counter(
        pair for members in groups.values() for pair in permutations(members, 2)
    )
    degrees, weighted_degrees = Counter(), Counter()
    for (source, _), weight in weights.items():
        degrees[source] += 1
        weighted_degrees[source] += weight
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(3):
        contributions = Counter()
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / weighted_degrees[source]
        scores = {
            member: 0.15 / len(degrees) + 0.85 * contributions[member]
            for member in degrees
        }

    expected = [(member, degrees[member], scores[member]) for member in degrees]
    assert_rows(compute_centrality(memberships, "g", "m", iterations=3), expected)


def test_connected_components_of_chain_star_and_isolated_node(frame):
    chain = list(range(100, 164))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((9, leaf) for leaf in range(1, 9)), (50, 50)]
    expected = [(node, 100, 64) for node in chain] + [
        (node, 1, 9) for node in range(1, 10)
    ]
    assert_rows(
        connected_components(frame("a bigint, b bigint", edges)),
        [*expected, (50, 50, 1)],
    )


def test_teammate_pairs_require_matching_non_null_teams(raw):
    rows = [(1, 1, "A", 5.0), (1, 2, "A", None), (1, 3, None, 1.0), (2, 3, None, 2.0)]
    details_df = raw("game_details", DETAILS, [*rows, (2, 1, None, 4.0)])
    assert_rows(
        graph.build_player_pairs(graph.appearances(details_df)),
        [
            (2, 1, "shares_team", 1, None, 5.0),
            (3, 1, "plays_against", 2, 3.0, 9.0),
            (3, 2, "plays_against", 1, 1.0, None),
        ],
    )


def test_team_vertex_takes_all_properties_from_first_row(raw):
    teams_df = raw(
        "teams",
        "line_no team_id abbreviation nickname city arena yearfounded",
        [
            (2, 1, "OWL", "Bad Owls", "Town", "Hall", 1900),
            (1, 1, "OWL", "Owls", "Town", None, 1900),
        ],
    )
    properties = dict(zip(graph.TEAM_PROPERTIES, ["OWL", "Owls", "Town", None, "1900"]))
    assert_rows(graph.build_team_map_vertices(teams_df), [(1, "team", properties)])


def test_reloading_edges_upserts_and_preserves_other_games(raw, warehouse):
    files = []
    for rows in (
        [(1, 7, "A", 5.0), (2, 7, "A", 6.0)],
        [(2, 7, "A", 8.0)],
        [(2, 7, "A", 8.0)],
    ):
        graph.load_plays_in(warehouse, raw("game_details", DETAILS, rows))
        files.append(list_parquet_files(warehouse.root))
    assert files[0] < files[1] == files[2]
    assert warehouse.spark.read.parquet(*map(str, files[1] - files[0])).count() == 1
    stored_df = graph.read_plays_in(warehouse).select("object_identifier", "pts")
    assert_rows(stored_df, [("1", 5.0), ("2", 8.0)])
