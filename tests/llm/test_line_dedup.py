"""Test line deduplication against brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from reelmine.llm import budgets
from reelmine.llm.kernels.lines import describe_lines
from reelmine.llm.line_dedup import remove_repeated_lines
from reelmine.llm.prefix_index import Rarity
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

SCHEMA = f"doc_id bigint, text string, n_lines string, {CONFLICTING_COLUMNS}"


def without_repeats(
    texts: dict[int, str | None], threshold_percent: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        kept_lines, num_lines, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            words = get_shingles(line, 1)
            num_lines += bool(words)
            if any(
                is_similar(words, seen_words, threshold_percent) for seen_words in seen
            ):
                num_removed += 1
            else:
                kept_lines.append(line)
            seen.add(words)
        results[doc_id] = (text and "\n".join(kept_lines), num_lines, num_removed)
    return results


@pytest.mark.parametrize(("percent", "list_entries"), [(80, 1_024), (60, 5)])
def test_removes_only_near_duplicates_of_earlier_lines(
    spark, configure, percent, list_entries
):
    configure({budgets.LIST_ENTRIES.setting: list_entries})
    rng = random.Random(percent)
    base_lines = [generate_text(rng, rng.randint(1, 40), 60) for _ in range(40)]
    base_lines += [generate_text(rng, 900, 5_000)] + base_lines[:1] * 20
    texts = [
        "\n".join(
            apply_random_edits(rng, line, rng.randint(0, 5))
            for line in rng.sample(base_lines, 6)
        )
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, base_lines[40], num_edits)
        for num_edits in (60, 90, 120, 150, 250, 350)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), 999), texts + 2 * EDGE_CASE_TEXTS))
    rows = [*texts.items(), *list(texts.items())[:3]]
    docs_df = create_df(
        spark,
        [(*row, "x", *PLACEHOLDER_VALUES) for row in [*rows, (None, "word\nword")]],
        SCHEMA,
    )

    results = without_repeats(texts, percent) | {None: ("word\nword", 2, 0)}
    doc_ids = [doc_id for doc_id, _ in rows] + [None]
    expected = [
        (doc_id, *results[doc_id][:2], *PLACEHOLDER_VALUES, results[doc_id][2])
        for doc_id in doc_ids
    ]
    assert 100 < sum(row[-1] for row in expected) < sum(row[2] for row in expected) - 40
    assert_same_rows(remove_repeated_lines(docs_df, percent / 100), expected)


def test_keeps_shared_line_once_across_texts_with_same_id(spark):
    docs_df = create_df(
        spark, [(1, "same line\none"), (1, "two\nSame Line")], "doc_id int, text string"
    )
    texts = {text for _, text, _, _ in to_sorted_rows(remove_repeated_lines(docs_df))}
    assert texts in ({"same line\none", "two"}, {"one", "two\nSame Line"})


def test_prefix_starts_with_rarest_word(spark):
    texts = [f"the of and rare{i}" for i in range(50)]
    rarity = Rarity.of(create_df(spark, zip(texts), "text string"), width=1)
    batch = pa.record_batch({"doc_id": range(50), "variant": range(50), "text": texts})
    (lines,) = describe_lines(
        iter([batch]), rarity.levels, rarity.first_frequent, Fraction(4, 5)
    )
    assert len({prefix[0] for prefix in lines["rare"].to_pylist()}) == 50


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(remove_repeated_lines(create_df(spark, [], SCHEMA))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(create_df(spark, [], SCHEMA), 0)
