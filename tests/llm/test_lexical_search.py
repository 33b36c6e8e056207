"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelmine.llm import budgets
from reelmine.llm.lexical_search import (
    IndexStore,
    LexicalIndex,
    SearchItems,
    rank_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

DOCS_SCHEMA = "doc_id bigint, text string, shard string, term string, item_id string, score string"
ITEMS_SCHEMA = "item_id bigint, text string, doc_id string, term string"

RNG = random.Random(11)
TEXTS = [
    generate_text(RNG, RNG.randrange(1, 60), vocabulary=3_000) + " All"
    for _ in range(1_200)
]
TEXTS += [
    *EDGE_CASE_TEXTS,
    "w7,W7_w7-x9",
    *["a tie"] * 30,
    generate_text(RNG, 150_000) + " at-last",
]
DOC_ROWS = [*zip(RNG.sample(range(-50, 2**40, 2**28), len(TEXTS)), TEXTS)]
DOC_ROWS += [DOC_ROWS[0], (None, "école tie")]
ITEM_ROWS = [
    (item_id, generate_text(RNG, 25, vocabulary=3_500)) for item_id in range(20)
]
ITEM_ROWS += [
    *enumerate([*EDGE_CASE_TEXTS, "TIE tie", "last w7", "unheard", "all"], 100)
]
ITEM_ROWS += [(0, TEXTS[0]), (None, "École"), (None, "école")]


def terms_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_bm25_ranking(
    k: int, k1_tenths: int = 20, b_percent: int = 50
) -> list[tuple]:
    docs = [
        (doc_id, Counter(terms_of(text))) for doc_id, text in DOC_ROWS if terms_of(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    terms_by_item, rows = defaultdict(set), []
    for item_id, text in ITEM_ROWS:
        terms_by_item[item_id].update(terms_of(text))

    def compute_score(terms: set, term_freqs: Counter) -> int:
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * len(docs) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in terms & term_freqs.keys()
        )

    for item_id, terms in terms_by_item.items():
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in docs
            if (score := compute_score(terms, term_freqs))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return create_df(spark, DOC_ROWS, DOCS_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, ITEM_ROWS, ITEMS_SCHEMA)


def test_returns_top_k_documents_per_item(docs, items):
    assert_same_rows(rank_documents(docs, items, k=12), compute_bm25_ranking(12))


def test_ranking_is_unchanged_by_small_shards_bundles_and_saturated_filter(
    docs, items, configure, shrink
):
    configure({budgets.SHARD_DOCUMENTS.setting: 150, budgets.BUNDLE_ITEMS.setting: 10})
    configure({budgets.SHARD_BYTES.setting: 100_000})
    shrink(FILTER_BYTES=8)
    assert_same_rows(rank_documents(docs, items, k=12), compute_bm25_ranking(12))


def test_full_index_supports_custom_bm25_parameters_and_owner_counts(docs, items):
    index = LexicalIndex.of(docs)
    search_items = SearchItems.of(items)
    assert_same_rows(
        index.search(search_items, 2_000, 12, 75, owners=1),
        compute_bm25_ranking(2_000, 12, 75),
    )
    plan = (
        index.search(search_items, owners=3)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("FlatMapCoGroupsInArrow") == 3
    with pytest.raises(ValueError, match="positive"):
        index.search(search_items, k=0)


def test_incremental_index_matches_full_index_scores(spark, items, tmp_path):
    search_items = SearchItems.of(items)
    store = IndexStore(spark, str(tmp_path))
    assert to_sorted_rows(store.read().search(search_items)) == []
    for batch_id, rows in [
        (0, DOC_ROWS[:500]),
        (0, DOC_ROWS[:500]),
        (1, []),
        (3, DOC_ROWS[500:]),
    ]:
        store.add(create_df(spark, rows, DOCS_SCHEMA).repartition(2), batch_id)
    assert_same_rows(
        IndexStore(spark, str(tmp_path)).read().search(search_items, 12),
        compute_bm25_ranking(12),
    )
    assert store.read(before=3).documents == 500
    with pytest.raises(ValueError, match="from 4 on"):
        store.add(create_df(spark, DOC_ROWS[:1], DOCS_SCHEMA), 2)


def test_item_specific_index_rejects_other_items(docs, items):
    index = LexicalIndex.of(docs, only_for=SearchItems.of(items.where("item_id = 1")))
    with pytest.raises(ValueError, match="other items"):
        index.search(SearchItems.of(items))


def test_returns_no_rows_without_documents_items_or_matching_terms(spark, docs, items):
    for rows in ([], [(1, None), (2, "?!")], [(1, "unasked")]):
        result_df = rank_documents(create_df(spark, rows, DOCS_SCHEMA), items)
        assert (result_df.columns, to_sorted_rows(result_df)) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )
    assert to_sorted_rows(rank_documents(docs, items.limit(0))) == []
