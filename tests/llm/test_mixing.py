"""Test source mixing against a running total over each source's documents in hash order."""

import random
from collections import Counter

import pytest

from reelmine.llm.mixing import MeasuredCorpus, assign_cyclic_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    PLACEHOLDER_VALUES,
    split_words,
)
from tests.support.comparison import to_dict, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"doc_id bigint, source string, text string, {CONFLICTING_COLUMNS}"
WEIGHTS_SCHEMA = "source string, weight double"


def test_sampling_stops_at_document_boundary_nearest_source_target(spark):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(0, 30) for _ in range(40_000))]
    sources = rng.choices(["hot", "Z", "é", None], [30, 1, 3, 2], k=len(texts))
    rows = [
        *zip(range(len(texts)), sources, texts),
        (-1, "void", None),
        (None, "Z", "no id"),
    ]
    docs_df = create_df(spark, [(*row, *PLACEHOLDER_VALUES) for row in rows], SCHEMA)
    corpus = MeasuredCorpus.of(docs_df)
    weights_df = assign_cyclic_weights(corpus.sources(), (3, 1, 2))
    assert to_dict(weights_df) == {"Z": 3, "hot": 1, "void": 2, "é": 3, None: 1}

    sort_keys = to_dict(corpus.sizes.select("doc_id", "place"))
    previous_copies = Counter()
    sizes = {doc_id: len(split_words(text)) for doc_id, _, text in rows}
    for fraction in (0.1, 1.5):
        mix = corpus.mix(weights_df, fraction, max_repeats=2)
        report = sorted(mix.report().collect(), key=lambda row: sort_keys[row.doc_id])
        assert {row.doc_id: row.size for row in report} == sizes
        targets = {row.source: row.target for row in report}
        assert sum(targets.values()) == pytest.approx(fraction * sum(sizes.values()))
        running_totals = Counter()
        for row in filter(lambda row: row.size, report):
            full_passes, remainder = divmod(row.target, row.source_size)
            assert row.taken == row.size * (
                full_passes + (running_totals[row.source] + row.size / 2 < remainder)
            )
            running_totals[row.source] += row.size
        copies = Counter({row.doc_id: row.copies for row in report})
        assert previous_copies <= copies and max(copies.values()) <= 2
        previous_copies = copies
    assert Counter(to_sorted_rows(mix.take(docs_df))) == Counter(
        {(*r, *PLACEHOLDER_VALUES): copies[r[0]] for r in rows}
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 30, "c": 160, "unweighted": 100}
    rows = [
        (1, source, "w " * (size // 2), *PLACEHOLDER_VALUES)
        for source, size in sizes.items()
    ] * 2
    weights_df = create_df(
        spark,
        [("a", 2.0), ("b", 1.0), ("c", 1.0), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    report_df = (
        MeasuredCorpus.of(create_df(spark, rows, SCHEMA))
        .mix(weights_df, 0.6, max_repeats=2)
        .report()
    )
    targets = to_dict(report_df.select("source", "target").distinct())
    assert targets == pytest.approx({"a": 20, "b": 60, "c": 100, "unweighted": 0})


def test_empty_input_returns_no_rows(spark):
    corpus = MeasuredCorpus.of(create_df(spark, [], SCHEMA))
    assert (
        to_sorted_rows(
            corpus.mix(assign_cyclic_weights(corpus.sources(), [1]), 1, 2).report()
        )
        == []
    )
