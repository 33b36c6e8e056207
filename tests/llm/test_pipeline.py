"""Tests for the corpus pipeline stages on edge-case inputs. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from reelmine.llm.language import learn_profiles
from reelmine.llm.tables import SCHEMAS
from reelmine.plans.concurrency import map_concurrently
from reelmine.sources.tables import table_path
from tests.llm.corpus import CONFLICTING_COLUMNS, PLACEHOLDER_VALUES, generate_text
from tests.support.comparison import to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"{SCHEMAS['documents']}, {CONFLICTING_COLUMNS}, n_lines string, n_removed string, lang_pred string"
EXTRA_VALUES = (*PLACEHOLDER_VALUES, "x", "x", "x")

RNG = random.Random(3)
LINES = [generate_text(RNG, 30, vocabulary=5_000) for _ in range(12)]
TEXTS = {
    1: "\n".join(LINES[:8]),
    2: "\n".join(LINES[:8]),
    3: "\n".join([*LINES[:8], "w1 w2 w3 w4 w5 w6"]),
    4: "\n".join([*LINES[:7], "w7 w8 w9"]),
    5: "\n".join([LINES[0], LINES[8]]),
    6: generate_text(RNG, 130_000, vocabulary=5_000),
    7: None,
    8: "",
    9: LINES[9],
    None: LINES[10],
}
ROWS = [
    (doc_id, text, "en", "web" if doc_id else None, None, *EXTRA_VALUES)
    for doc_id, text in TEXTS.items()
]
ROWS += [ROWS[-2], (10, LINES[11], None, None, None, *EXTRA_VALUES)]


def count_ids(rows: list[tuple]) -> Counter:
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list[tuple]]:
    """Run each stage on the same input and return the output rows by stage name."""
    stages = dict(corpus_pipeline.STAGES)
    docs_df = create_df(spark, ROWS, SCHEMA)
    outputs = map_concurrently(
        spark,
        lambda stage: to_sorted_rows(stage(spark, docs_df, "")),
        stages.values(),
        5,
    )
    return dict(zip(stages, outputs))


def test_extra_columns_pass_through_unchanged(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert {row[5:] for row in results[name]} == {EXTRA_VALUES}


def test_language_filter_drops_only_texts_without_letters(results):
    assert count_ids(results["language_id"]) == count_ids(ROWS) - Counter([7, 8])


def test_line_dedup_drops_near_duplicate_documents_and_strips_shared_lines(results):
    assert count_ids(results["line_dedup"]) == count_ids(ROWS) - Counter([2, 3, 4])
    for doc_id, text, _, _, n_chars, *_ in results["line_dedup"]:
        assert text == {**TEXTS, 5: LINES[8], 10: LINES[11]}[doc_id]
        assert n_chars == (None if text is None else len(text))


def test_jaccard_dedup_keeps_smallest_id_per_duplicate_group(results):
    assert count_ids(results["ngram_jaccard_join"]) == count_ids(ROWS) - Counter(
        [2, 3, 4]
    )


def test_source_mixing_samples_each_row_at_most_twice(results):
    assert set(results["source_mixing"]) <= set(ROWS)
    assert Counter([6]) <= count_ids(results["source_mixing"]) <= count_ids(2 * ROWS)


def test_every_row_is_packed(results):
    assert count_ids(
        [row for row in results["best_fit_packing"] if row[1] == 0]
    ) == count_ids(ROWS)


def test_unlabeled_corpus_is_kept_with_warning_or_filtered_by_given_profiles(spark):
    unlabeled_df = create_df(
        spark, [(1, LINES[0]), (2, "東京タワー"), (3, "12"), (4, None)], SCHEMA
    )
    with pytest.warns(UserWarning, match="no text has a lang"):
        filtered_df = corpus_pipeline.keep_known_languages(spark, unlabeled_df, "")
    assert count_ids(to_sorted_rows(filtered_df)) == Counter([1, 2])
    profiles = learn_profiles(create_df(spark, ROWS, SCHEMA))
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabeled_df, "", profiles
    )
    assert count_ids(to_sorted_rows(filtered_df)) == Counter([1])


def test_empty_input_runs_through_all_stages(spark, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and to_sorted_rows(packed_df) == []
