"""Tests for hierarchy traversal, connected components and set similarity against brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest

from termjury.operators import similarity
from termjury.operators.components import component_roots
from termjury.operators.hierarchy import ancestor_closure, ancestors_of, descendants_of
from termjury.schemas import CONCEPT_LINKS
from tests.support import collect_row_counts, create_df


def create_members_df(spark, sets):
    rows = [
        (set_id, concept_id)
        for set_id, members in sets.items()
        for concept_id in members
    ]
    return create_df(spark, rows, "concept_set_id long, concept_id long")


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def sets():
    """Return random sets, small sets sharing one concept, duplicates and many near-duplicates."""
    rng = random.Random(3)
    concept_sets = [set(rng.sample(range(1, 25), rng.randint(1, 9))) for _ in range(90)]
    concept_sets += [{0, 100 + n} for n in range(80)] + [{0, 100, 101}]
    concept_sets += [{200, 201, 202, 203, 300 + n, 400 + n // 2} for n in range(90)]
    concept_sets += concept_sets[::7]
    rng.shuffle(concept_sets)
    return dict(enumerate(concept_sets))


def test_ancestor_closure_finds_shortest_paths_in_long_cycle(spark):
    size = 40
    cycle = [(node, (node + 1) % size) for node in range(size)]
    links_df = create_df(spark, [*cycle, (0, 30), (5, 5), cycle[0]], CONCEPT_LINKS)
    expected = Counter(
        (a, b, min((b - a) % size, -a % size + 1 + (b - 30) % size))
        for a in range(size)
        for b in range(size)
        if a != b
    )
    assert collect_row_counts(ancestor_closure(links_df)) == expected


@pytest.mark.parametrize("walk, end", [(ancestors_of, 0), (descendants_of, 1)])
def test_traversal_from_selected_concepts_matches_breadth_first_search(
    spark, walk, end
):
    rng = random.Random(2)
    edges = [(node, (node + 1) % 21) for node in range(21)] + [(5, 5), (0, 1), (20, 40)]
    edges += [tuple(rng.choices(range(40, 90), k=2)) for _ in range(90)]
    paths = []
    for start in range(90):
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            paths += [(start, ancestor, depth) for ancestor in frontier]
    start_ids = [3, 3, 5, None, 999, *range(40, 90, 7)]
    start_ids_df = create_df(spark, list(zip(start_ids)), "id long")
    result_df = walk(start_ids_df, create_df(spark, edges, CONCEPT_LINKS))
    assert collect_row_counts(result_df) == Counter(
        path for path in paths if path[end] in start_ids
    )


def test_component_roots_handles_long_shuffled_chain_and_sparse_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(200, 300), k=2) for _ in range(70)),
    ]
    expected_roots = find_connected_components(range(300), edges)
    result_df = component_roots(create_df(spark, edges, "a long, b long"))
    assert collect_row_counts(result_df) == Counter(
        (node, root) for node, root in expected_roots.items() if node != root
    )


@pytest.mark.parametrize("threshold", [1 / 3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force(spark, sets, threshold):
    expected = Counter(
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            len(sets[a] & sets[b]),
            jaccard(sets[a], sets[b]),
        )
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= threshold
    )
    assert (
        collect_row_counts(
            similarity.find_similar_sets(create_members_df(spark, sets), threshold)
        )
        == expected
    )


def test_clusters_match_connected_components_of_similarity_graph(spark, sets):
    edges = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.5
    ]
    clusters_df = similarity.cluster_similar_sets(create_members_df(spark, sets))
    expected = Counter(find_connected_components(sets, edges).items())
    assert collect_row_counts(clusters_df, "concept_set_id", "family_id") == expected


def test_nearest_sets_finds_near_optimal_match_for_every_eligible_set(spark, sets):
    reviewed_ids = random.Random(1).sample(sorted(sets), 100)
    reviewed_df = create_df(spark, list(zip(reviewed_ids)), "concept_set_id long")
    rows = similarity.nearest_sets(
        create_members_df(spark, sets), reviewed_df
    ).collect()
    jaccard_by_set = {row.concept_set_id: row.jaccard for row in rows}
    assert len(jaccard_by_set) == len(rows) and not jaccard_by_set.keys() & reviewed_ids
    for set_id, reviewed_id, n_shared, score in rows:
        assert reviewed_id in reviewed_ids and n_shared == len(
            sets[set_id] & sets[reviewed_id]
        )
        assert 0.3 <= score == jaccard(sets[set_id], sets[reviewed_id])
    for set_id in sets.keys() - reviewed_ids:
        best_score = max(
            jaccard(sets[set_id], sets[reviewed_id]) for reviewed_id in reviewed_ids
        )
        assert best_score < 0.3 or jaccard_by_set[set_id] >= best_score - 0.1


@pytest.mark.parametrize("search", ["families", "nearest"])
def test_near_duplicates_do_not_trigger_all_pairs_comparison(spark, search):
    near_duplicates_df = create_members_df(
        spark, {n: {1, 2, 3, 4, 5, 6, 1000 + n} for n in range(600)}
    )
    original_verify = similarity.Profiles.verify
    candidate_counts = []

    def verify_spy(profiles, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(profiles, candidates)

    with patch.object(similarity.Profiles, "verify", verify_spy):
        if search == "families":
            assert collect_row_counts(
                similarity.cluster_similar_sets(near_duplicates_df), "family_id"
            ) == {(0,): 600}
        else:
            reviewed_df = spark.range(300).toDF("concept_set_id")
            assert (
                similarity.nearest_sets(near_duplicates_df, reviewed_df).count() == 300
            )
    assert sum(candidate_counts) <= 6 * 600


@pytest.mark.parametrize("n_bystanders", [0, 70])
def test_nearest_sets_is_unaffected_by_dissimilar_sets(spark, n_bystanders):
    sets = {n: {n // 2, 100 + n} for n in range(20)}
    sets |= {
        100 + n: {*range(10), *range(-30 * n - 30, -30 * n)}
        for n in range(n_bystanders)
    }
    reviewed_df = spark.range(0, 20, 2).toDF("concept_set_id")
    result_df = similarity.nearest_sets(create_members_df(spark, sets), reviewed_df)
    assert collect_row_counts(result_df) == Counter(
        (n + 1, n, 1, 1 / 3) for n in range(0, 20, 2)
    )


def test_dissimilar_sets_with_common_concept_share_one_bucket(spark):
    dissimilar_df = create_members_df(spark, {n: {0, 1_000 + n} for n in range(2_000)})
    original_spread_join = similarity.spread_join
    right_row_counts = []

    def spread_join_spy(left_df, right_df, join_keys, *args):
        if join_keys == ["concept_id"]:
            right_row_counts.append(right_df.count())
        return original_spread_join(left_df, right_df, join_keys, *args)

    with patch.object(similarity, "spread_join", spread_join_spy):
        assert collect_row_counts(
            similarity.cluster_similar_sets(dissimilar_df), "n_sets"
        ) == {(1,): 2_000}
    assert set(right_row_counts) == {1}
