"""Compare graph algorithms with brute-force results on small graphs with hubs, chains and isolated components."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from forgetide.graph import (
    communities,
    components,
    core,
    influence,
    lockstep,
    related,
    similar,
)
from forgetide.graph.links import build_actor_links
from forgetide.operators import skew
from forgetide.schemas import FORK, LONG, STRING, TIMESTAMP_NTZ, WATCH, make_schema
from tests.support import archive, at, make_event, create_df, collect_sorted_rows

LINK_SCHEMA = make_schema(actor_login=STRING, repo_id=LONG)
EVENT_SCHEMA = make_schema(
    actor_login=STRING, repo_name=STRING, type=STRING, created_time=TIMESTAMP_NTZ
)


@pytest.fixture(autouse=True)
def small_keys_are_hot(monkeypatch):
    """Lower the skew thresholds so these small graphs exercise the key-salting code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 6)


def generate_skewed_links(seed):
    """Generate random links with three hub actors, one popular repository and two isolated components."""
    rng = random.Random(seed)
    links = {
        (f"a{actor}", rng.randrange(40))
        for actor in range(50)
        for _ in range(rng.randrange(1, 7))
    }
    links |= {
        (f"hub{hub}", repo)
        for hub in range(3)
        for repo in range(70)
        if rng.random() < 0.7
    }
    links |= {(f"a{actor}", 5) for actor in range(0, 60, 2)}
    return sorted(
        links | {("alone", -(2**63)), ("A0", 2**63 - 1), ("é", 2**63 - 1), ("é", 900)}
    )


def group_into_sets(pairs):
    members = defaultdict(set)
    for key, member in pairs:
        members[key].add(member)
    return members


def group_actors_by_repo(links):
    return group_into_sets((repo, actor) for actor, repo in links)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_links_are_distinct_and_exclude_bots_and_missing_keys(spark):
    actors = ["ana", "ana", "Ana", "ci[bot]", "", None]
    events_df = archive(
        spark,
        [
            *(make_event("12:00", actor=actor) for actor in actors),
            make_event("12:00", repo_id=None),
        ],
    )
    assert collect_sorted_rows(build_actor_links(events_df)) == [("Ana", 1), ("ana", 1)]
    assert build_actor_links(events_df, with_bots=True).count() == 3


def test_connected_components_converge_on_long_chain(spark):
    links = generate_skewed_links(1) + [
        (f"step{n}", 1_000 + n + offset) for n in range(60) for offset in (0, 1)
    ]
    groups = []
    for repositories in group_into_sets(links).values():
        overlapping = [group for group in groups if group & repositories]
        groups = [group for group in groups if group not in overlapping] + [
            repositories.union(*overlapping)
        ]
    expected = [
        (
            repo,
            min(group),
            len(group),
            len({actor for actor, linked_repo in links if linked_repo in group}),
        )
        for group in groups
        for repo in group
    ]
    assert collect_sorted_rows(
        components.connected_components(create_df(spark, links, LINK_SCHEMA))
    ) == sorted(expected)


def test_k_core_prunes_until_convergence(spark):
    # Removals cascade through this band subgraph: each one lowers the next node's degree.
    links = generate_skewed_links(2) + [
        (f"band{n}", 1_000 + n + offset) for n in range(12) for offset in range(3)
    ]
    core_links, previous_links = links, None
    while core_links != previous_links:
        degree = Counter(node for link in core_links for node in link)
        core_links, previous_links = [
            link for link in core_links if min(degree[node] for node in link) >= 3
        ], core_links
    expected = [
        (repo, len(actors), len(group_actors_by_repo(links)[repo]))
        for repo, actors in group_actors_by_repo(core_links).items()
    ]
    assert expected and collect_sorted_rows(
        core.compute_k_core(create_df(spark, links, LINK_SCHEMA))
    ) == sorted(expected)


@pytest.mark.parametrize("iterations", [3, 20])
def test_pagerank_matches_reference_implementation(spark, iterations):
    links = generate_skewed_links(3)
    neighbours = {**group_into_sets(links), **group_actors_by_repo(links)}
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for node, adjacent in neighbours.items()
        }
    expected = [
        (repo, len(neighbours[repo]), pytest.approx(scores[repo], 1e-12))
        for repo in sorted(group_actors_by_repo(links))
    ]
    assert (
        collect_sorted_rows(
            influence.compute_repository_pagerank(
                create_df(spark, links, LINK_SCHEMA), iterations
            )
        )
        == expected
    )


def assert_related_repos_match_exact_jaccard(spark, links):
    actors_by_repo = group_actors_by_repo(links)
    expected = []
    for repo, actors in actors_by_repo.items():
        candidates = [
            other
            for other in actors_by_repo
            if other != repo and len(actors & actors_by_repo[other]) >= 2
        ]
        for rank, other in enumerate(
            sorted(candidates, key=lambda o: (-jaccard(actors, actors_by_repo[o]), o))[
                :4
            ],
            1,
        ):
            expected.append(
                (
                    repo,
                    rank,
                    other,
                    len(actors & actors_by_repo[other]),
                    jaccard(actors, actors_by_repo[other]),
                )
            )
    result_df = related.find_related_repositories(
        create_df(spark, links, LINK_SCHEMA), k=4
    )
    assert collect_sorted_rows(
        result_df,
        "repo_id",
        "position",
        "related_repo_id",
        "shared_actors",
        "similarity",
    ) == sorted(expected)


@pytest.mark.parametrize("hub_links", [3, 20, 1_000])
def test_related_repositories_are_exact_for_any_hub_threshold(
    spark, monkeypatch, hub_links
):
    monkeypatch.setattr(related, "HUB_LINKS", hub_links)
    assert_related_repos_match_exact_jaccard(spark, generate_skewed_links(4))


def test_candidate_pairs_grow_subquadratically_with_overlapping_hubs(
    spark, monkeypatch
):
    original_total = related._total
    candidate_counts = Counter()

    def total_spy(cooccurrences):
        pairs_df = original_total(cooccurrences)
        candidate_counts[size] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(related, "HUB_LINKS", 50)
    monkeypatch.setattr(related, "_total", total_spy)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10_000)
    monkeypatch.setattr(skew, "CROWDED_KEY_ROWS", 10_000)
    rng = random.Random(9)
    for size in (300, 600):
        links = [
            (f"hub{hub}", repo)
            for hub in range(30)
            for repo in range(size)
            if rng.random() < 0.5
        ]
        assert_related_repos_match_exact_jaccard(spark, links)
    assert (
        candidate_counts[600] < 3.2 * candidate_counts[300]
        and candidate_counts[600] < 600**2 / 3
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_similar_actor_pairs(spark, threshold):
    rng = random.Random(5)
    links = generate_skewed_links(5) + [
        (f"twin{n}", repo)
        for n in range(40)
        for repo in rng.sample(range(14), rng.randrange(4, 13))
    ]
    eligible_actors = sorted(
        (actor, repositories)
        for actor, repositories in group_into_sets(links).items()
        if len(repositories) >= 5
    )
    expected = [
        (a, b, jaccard(x, y))
        for (a, x), (b, y) in combinations(eligible_actors, 2)
        if jaccard(x, y) >= threshold
    ]
    assert (
        expected
        and collect_sorted_rows(
            similar.find_similar_actors(create_df(spark, links, LINK_SCHEMA), threshold)
        )
        == expected
    )


@pytest.mark.parametrize(
    "crowd, busy, restless",
    [(1_000, 16, 1_000), (0, 0, 1_000), (0, 9, 1_000), (2, 6, 7)],
)
def test_finds_lockstep_pairs_on_high_and_low_traffic_repositories(
    spark, monkeypatch, crowd, busy, restless
):
    monkeypatch.setattr(lockstep, "BUSY_SLOTS", busy)
    monkeypatch.setattr(lockstep, "CROWD_ACTORS", crowd)
    monkeypatch.setattr(lockstep, "RESTLESS_SLOTS", restless)
    rng = random.Random(6)
    rows = [
        (
            rng.choice(["hot", None, "", *(f"a{n}" for n in range(20))]),
            rng.choice(["popular", "", f"r{rng.randrange(8)}"]),
            rng.choice([WATCH, WATCH, WATCH, FORK]),
            at("12:00")
            + timedelta(seconds=rng.choice([0, 1]) + 150 * rng.randrange(14)),
        )
        for _ in range(420)
    ]
    watches = sorted(row for row in rows if row[0] and row[2] == WATCH)
    repos_by_actor_pair = group_into_sets(
        ((a[0], b[0]), a[1])
        for a, b in combinations(watches, 2)
        if a[0] != b[0] and a[1] == b[1] and abs(a[3] - b[3]) <= timedelta(minutes=5)
    )
    expected = sorted(
        (*pair, len(names))
        for pair, names in repos_by_actor_pair.items()
        if len(names) >= 3
    )
    assert (
        expected
        and collect_sorted_rows(
            lockstep.find_lockstep_watchers(create_df(spark, rows, EVENT_SCHEMA))
        )
        == expected
    )


def test_lockstep_candidates_exclude_pairs_matching_on_only_two_repositories(
    spark, monkeypatch
):
    original_propose = lockstep._propose
    candidate_counts = []

    def propose_spy(*args):
        pairs_df = original_propose(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(lockstep, "_propose", propose_spy)
    for size in (100, 200):
        rows = [
            (f"a{n}", repo, WATCH, at("12:00"))
            for n in range(size)
            for repo in ("first", "second")
        ]
        # On each of two additional popular repositories, every actor co-occurs with exactly one other actor.
        rows += [
            (
                f"a{n}",
                repo,
                WATCH,
                at("13:00")
                + timedelta(hours=(n + shift) % size // 2, days=repeat * 30),
            )
            for n in range(size)
            for shift, repo in enumerate(("third", "fourth"))
            for repeat in range(2)
        ]
        assert (
            lockstep.find_lockstep_watchers(
                create_df(spark, rows, EVENT_SCHEMA)
            ).count()
            == size
        )
    assert candidate_counts[1] == 2 * candidate_counts[0]


def test_repository_shared_by_all_actors_does_not_merge_communities(spark):
    rng = random.Random(7)
    clusters = [range(100 * n, 100 * n + 8) for n in range(1, 6)]
    links = [
        (f"{cluster.start}-{n}", repo)
        for cluster in clusters
        for n in range(15)
        for repo in [0, *rng.sample(cluster, 4)]
    ]
    assignments = communities.detect_repository_communities(
        create_df(spark, links, LINK_SCHEMA)
    ).collect()
    members = group_into_sets((row.community_id, row.repo_id) for row in assignments)
    assert sorted(
        sorted(group - {0}) for group in members.values() if group != {0}
    ) == list(map(list, clusters))
    for row in assignments:
        assert (row.community_id, row.repositories) == (
            min(members[row.community_id]),
            len(members[row.community_id]),
        )
        assert (
            0
            < row.inside_actors
            <= row.actors
            == len(group_actors_by_repo(links)[row.repo_id])
        )


def test_community_detection_iterates_until_modularity_stops_improving(
    spark, monkeypatch
):
    original_sweep = communities._Graph.sweep
    modularity_gains = []

    def sweep_spy(graph, before):
        after = original_sweep(graph, before)
        modularity_gains.append(after.modularity - before.modularity)
        return after

    monkeypatch.setattr(communities._Graph, "sweep", sweep_spy)
    communities.detect_repository_communities(
        create_df(spark, generate_skewed_links(8), LINK_SCHEMA)
    )
    assert min(modularity_gains[:-1]) > 0 >= modularity_gains[-1]
