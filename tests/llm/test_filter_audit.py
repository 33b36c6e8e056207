"""Test the document-term matrix and filter order audit against brute force on synthetic texts."""

import random
import re
from collections import Counter
from itertools import pairwise, permutations, product

import pytest
from pyspark.sql import functions as F

from reelmine.llm import budgets
from reelmine.llm.filter_audit import QualityFilters, audit_filter_orders
from reelmine.llm.term_matrix import TermMatrix
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df

DOCS_SCHEMA = (
    "doc_id bigint, text string, source string, "
    "part string, failed string, shard string, document string, digest string"
)


def make_text(num_words: int, num_distinct: int) -> str:
    return " ".join(f"n{i % num_distinct}" for i in range(num_words))


# Boundary cases on both sides of each filter threshold, plus a text longer than one chunk.
TEXTS = [*EDGE_CASE_TEXTS, make_text(199, 199), make_text(200, 100), make_text(200, 99)]
TEXTS += [
    "AB" + "é" * 98,
    "AB" + "é" * 97,
    "a|b",
    "A a A a #",
    generate_text(random.Random(12), 150_000),
]
ROWS = [
    (i, text, (None, "", "web", "books")[i % 4])
    for i, text in enumerate(TEXTS + TEXTS[::2])
]
ROWS += [ROWS[3], (None, "word", "web"), (-1, "a|b", "web")]


def get_failed_rules(doc_id: int | None, text: str | None) -> str:
    words, text = split_words(text), text or ""
    matching_ids = [
        other_id
        for other_id, other_text, _ in ROWS
        if (other_text or "") == text and other_id is not None
    ]
    failed_by_rule = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(matching_ids) < doc_id,
    }
    return "".join(rule for rule, failed in failed_by_rule.items() if failed)


@pytest.fixture
def small_shards(configure):
    configure({budgets.SHARD_DOCUMENTS.setting: 4, budgets.BUCKET_WORDS.setting: 100})


def test_term_matrix_stores_all_word_counts_with_shared_dictionary(spark, small_shards):
    matrix = TermMatrix.of(create_df(spark, ROWS, DOCS_SCHEMA).repartition(2), "text")
    word_by_id = to_dict(matrix.dictionary)
    assert sorted(word_by_id.values()) == sorted(
        {word for text in TEXTS for word in split_words(text)}
    )

    shards, actual = matrix.shards().collect(), {}
    for shard, offsets, term_ids, counts in shards:
        for row, (start, end) in enumerate(pairwise(offsets)):
            assert term_ids[start:end] == sorted(set(term_ids[start:end]))
            actual[shard, row] = dict(
                zip(map(word_by_id.get, term_ids[start:end]), counts[start:end])
            )
    texts = to_dict(matrix.rows.select("shard", "row", "document.text"))
    assert len(shards) > 5 and len(texts) == len(ROWS)
    assert actual == {
        row_key: Counter(split_words(text)) for row_key, text in texts.items()
    }


def test_filters_at_threshold_boundaries(spark, small_shards):
    expected = [
        (
            doc_id,
            source or "",
            len(words),
            len(set(words)),
            get_failed_rules(doc_id, text),
        )
        for doc_id, text, source in ROWS
        for words in [split_words(text)]
    ]
    assert {"", "B", "A", "AC", "AD", "AE"} <= {row[-1] for row in expected}
    assert_same_rows(
        QualityFilters().apply(create_df(spark, ROWS, DOCS_SCHEMA)), expected
    )


@pytest.mark.parametrize("letters", ["ABCDE", "XY"])
def test_audit_matches_brute_force_over_all_filter_orders(spark, letters):
    rng = random.Random(5)
    outcomes = [
        "".join(combination)
        for combination in product(*([rule, ""] for rule in letters))
    ]
    docs = [
        ("many", rng.choice(outcomes), rng.choice([0, 1, None])) for _ in range(300)
    ]
    docs += [("one", letters, 1), ("clean", None, 1)]

    expected = []
    for part in ("many", "one", "clean"):
        part_docs = [
            (failed or "", good) for name, failed, good in docs if name == part
        ]
        rows, shapley = [], Counter()
        for order in permutations(letters):
            remaining = part_docs
            for step, rule in enumerate(order, 1):
                removed = [good for failed, good in remaining if rule in failed]
                remaining = [doc for doc in remaining if rule not in doc[0]]
                failing = [failed for failed, _ in part_docs if rule in failed]
                counts = (
                    len(removed),
                    len(failing) - len(removed),
                    failing.count(rule),
                    removed.count(1),
                )
                rows.append(
                    (rule, (part, "".join(order), step, len(remaining), *counts))
                )
                shapley[rule] += len(removed)
        expected += [(*row, shapley[rule]) for rule, row in rows]
    outcomes_df = create_df(
        spark, docs, "part string, failed string, good int, step string, fails string"
    )
    assert_same_rows(
        audit_filter_orders(outcomes_df, letters, {"good_lost": F.expr("good = 1")}),
        expected,
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert (
        to_sorted_rows(
            audit_filter_orders(
                QualityFilters().apply(create_df(spark, [], DOCS_SCHEMA))
            )
        )
        == []
    )
    blank_df = QualityFilters().apply(
        create_df(spark, [(1, None), (2, "")], DOCS_SCHEMA)
    )
    assert to_sorted_rows(blank_df) == [(1, "", 0, 0, "A"), (2, "", 0, 0, "AE")]
    with pytest.raises(ValueError, match="one letter each"):
        audit_filter_orders(blank_df, "AAB")
