"""Tests for the shingle join against a brute-force pairwise comparison."""

import random

import pytest

from reelmine.llm import budgets, shingle_join
from reelmine.llm.shingle_join import drop_near_duplicates, link_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    PLACEHOLDER_VALUES,
    apply_random_edits,
    is_similar,
    generate_text,
    get_shingles,
)
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"doc_id bigint, text string, {CONFLICTING_COLUMNS}"
TIGHT_BUDGETS = {
    budgets.LIST_ENTRIES.setting: 4,
    budgets.BUNDLE_SETS.setting: 5,
    budgets.RARITY_COUNTERS.setting: 512,
}


def compute_expected_clusters(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = [get_shingles(text, width) for _, text in rows]
    valid_indices = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None]
    neighbors = {
        i: [
            j
            for j in valid_indices
            if j != i and is_similar(shingles[i], shingles[j], threshold_pct)
        ]
        for i in valid_indices
    }
    labels = [doc_id for doc_id, _ in rows]
    while stale_indices := [
        i for i in valid_indices if any(labels[j] < labels[i] for j in neighbors[i])
    ]:
        for i in stale_indices:
            labels[i] = min(labels[j] for j in neighbors[i])
    return [
        (doc_id, len(shingles[i]), labels[i], len(neighbors.get(i, ())))
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "limits"), [(3, 90, {}), (2, 70, TIGHT_BUDGETS)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, configure, width, percent, limits
):
    configure(limits)
    rng = random.Random(width)
    base_texts = [
        generate_text(rng, rng.choice([2, 6, 12, 25, 80, 300])) for _ in range(40)
    ]
    base_texts += [generate_text(rng, 150)] * 20 + [generate_text(rng, 8_000)]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 4))
        for _ in range(300)
    ]
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    rows = list(
        zip(rng.sample(range(-500, 500), 999), texts + edit_chain + 2 * EDGE_CASE_TEXTS)
    )
    rows += [rows[0], (rows[1][0], edit_chain[3]), (None, edit_chain[0])]

    expected = compute_expected_clusters(rows, width, percent)
    assert max(link_count for *_, link_count in expected) > 40
    docs = create_df(spark, [(*row, *PLACEHOLDER_VALUES) for row in rows], SCHEMA)
    assert_same_rows(link_similar_documents(docs, width, percent / 100), expected)
    without_counts = link_similar_documents(
        docs, width, percent / 100, count_links=False
    )
    assert_same_rows(without_counts, [row[:-1] for row in expected])


def test_near_duplicate_cluster_needs_about_one_comparison_per_bundle(
    spark, configure, monkeypatch
):
    configure({budgets.BUNDLE_SETS.setting: 10})
    text = generate_text(random.Random(1), 200)
    candidate_counts = []
    original_links = shingle_join._links

    def links_spy(bundles, members, candidates, threshold):
        candidate_counts.append(candidates.count())
        return original_links(bundles, members, candidates, threshold)

    monkeypatch.setattr(shingle_join, "_links", links_spy)
    docs = create_df(spark, [(n, f"{text} copy{n}") for n in range(1_000)], SCHEMA)
    assert to_sorted_rows(drop_near_duplicates(docs).select("doc_id")) == [(0,)]
    assert 90 < sum(candidate_counts) < 130


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    rng = random.Random(0)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (9, text.upper()),
        (7, other_text),
        (3, None),
        (4, None),
    ]
    docs = create_df(
        spark, [(*row, *PLACEHOLDER_VALUES) for row in [*rows, (None, text)]], SCHEMA
    )
    expected = [rows[1], *rows[3:], (None, text)]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *PLACEHOLDER_VALUES) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(link_similar_documents(create_df(spark, [], SCHEMA))) == []
