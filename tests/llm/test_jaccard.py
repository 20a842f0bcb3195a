"""Tests for the prefix-tree Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.checks import sorted_tuples
from tests.llm import brute_force, invented
from tests.llm.invented import (
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    generate_text,
)
from tillsight.llm.jaccard import JaccardJoin, drop_near_duplicates
from tillsight.llm.prefix_tree import OrderedSet, PrefixTree


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(set_specs, threshold):
    elements, ordered_sets = {}, []
    for set_id, (tokens, n_unshared) in enumerate(set_specs):
        weights = {token: token % 3 + 1 for token in sorted(tokens)}
        elements[set_id] = {
            (token, i) for token in tokens for i in range(weights[token])
        }
        elements[set_id] |= {("own", set_id, i) for i in range(n_unshared)}
        ordered_sets.append(
            OrderedSet(
                set_id, set_id, len(elements[set_id]), [*weights], [*weights.values()]
            )
        )
    expected = brute_force.jaccard_links(elements, threshold)

    tree = PrefixTree(ordered_sets, threshold)
    actual = {
        (a.id, b.id): n
        for a in ordered_sets
        for b, n in tree.matches(a, False)
        if a.id < b.id
    }
    assert actual == {pair: overlap for pair, (overlap, _) in expected.items()}
    spanning_edges = [
        (a.id, b.id) for a in ordered_sets for b, _ in tree.matches(a, True)
    ]
    components = brute_force.components(elements, expected)
    assert brute_force.components(elements, spanning_edges) == components
    assert len(spanning_edges) == len(components) - len(set(components.values()))


def make_near_duplicate_texts() -> list[str | None]:
    """Build exact and near-threshold duplicates, a similarity chain and boilerplate-heavy texts."""
    numbers = [str(number) for number in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One",
        "ÀB",
        "àb",
        *[generate_text(1)] * 30,
        generate_text(1).upper(),
    ]
    texts += [
        apply_random_edits(generate_text(2, 120), seed % 6, seed) for seed in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 3 + 10), 1 + seed % 3, seed)
        for seed in range(60)
    ]
    texts += [" ".join(numbers[start : start + 60]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n_extra, n_extra)}"
        for n_extra in range(4, 30)
    ]
    texts += [
        "p q r s t u v",
        "p q r s t u v w",
        generate_text(4, 20_000),
        apply_random_edits(generate_text(4, 20_000), 99, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "length", "per_tile"), [(0.75, 5, 512), (0.75, 5, 4), (0.5, 2, 9)]
)
def test_components_and_pairs_match_brute_force(spark, threshold, length, per_tile):
    texts = make_near_duplicate_texts()
    shingles = {
        doc_id: brute_force.shingles(text, length) for doc_id, text in enumerate(texts)
    }
    edges = brute_force.jaccard_links(shingles, Fraction(threshold))
    components = brute_force.components(shingles, edges)

    docs_df = invented.with_conflicting_columns(
        invented.create_documents_df(spark, texts)
    )
    join = JaccardJoin(docs_df, threshold, length, per_tile)
    assert sorted_tuples(join.components()) == [
        (n, len(shingles[n]), components[n]) for n in shingles
    ]
    representatives = {
        n: min(m for m in shingles if shingles[m] == shingles[n]) if shingles[n] else n
        for n in shingles
    }
    assert (
        dict(sorted_tuples(join.members(), "doc_id", "representative"))
        == representatives
    )
    expected_pairs = [
        (a, b, *sizes)
        for (a, b), sizes in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted_tuples(join.pairs()) == sorted(expected_pairs)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        make_document(5, generate_text(1)),
        make_document(3, apply_random_edits(generate_text(1), 1, 0), None),
        make_document(7, None),
    ]
    rows += [
        make_document(8, None),
        *[make_document(9, generate_text(2))] * 2,
        make_document(None, generate_text(1)),
    ]
    rows += [make_document(10, "a"), make_document(10, "b")]
    docs_df = invented.with_conflicting_columns(invented.create_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (rows[n]["doc_id"], rows[n]["text"], "extra") for n in (1, 2, 3, 4, 8, 6)
    ]
    assert sorted_tuples(deduped_df, "doc_id", "text", "component_id") == expected


def test_empty_input_returns_no_components(spark):
    assert sorted_tuples(JaccardJoin(invented.create_df(spark, [])).components()) == []
