"""Tests for encoding, packing and token counts against the reference tokenizer."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmine.llm.kernels.encoding import Encoder
from reelmine.llm.kernels.packing import OpenSequences
from reelmine.llm.packing import assemble_sequences, pack_documents
from reelmine.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_tokens,
    lead_and_paragraphs,
)
from reelmine.llm.tokenization import DEFAULT_TOKENIZER, broadcast_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    PLACEHOLDER_VALUES,
    load_tokenizer,
    generate_text,
    get_tokenizer_path,
)
from tests.support.comparison import to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"doc_id bigint, text string, {CONFLICTING_COLUMNS}"
FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u2003\u3000'.1é東क🙂",
    "the",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_ids_and_offsets_match_full_text_encoding(spark, name):
    encoder = Encoder(broadcast_tokenizer(spark, get_tokenizer_path(name)).value)
    tokenizer = load_tokenizer(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def check_encoding(texts):
        tokens, spans = encoder.encode_with_offsets(pa.array(texts, pa.string()))
        text_offsets = accumulate(map(len, texts), initial=0)
        for text, text_offset, (start, end) in zip(
            texts, text_offsets, pairwise(tokens.bounds)
        ):
            expected = tokenizer.encode(text, add_special_tokens=False)
            assert tokens.ids[start:end].tolist() == expected.ids
            assert (
                list(zip(*(bounds[start:end] - text_offset for bounds in spans)))
                == expected.offsets
            )

    check_encoding()


@given(
    st.integers(1, 70).flatmap(
        lambda limit: st.tuples(st.just(limit), st.lists(st.integers(1, limit)))
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    used = defaultdict(int)
    for length in lengths:
        best_fit = max(
            (size for size in used.values() if size + length <= capacity), default=0
        )
        sequence, offset = sequences.place(length)
        assert offset == used[sequence] == best_fit
        used[sequence] += length


def test_packing_preserves_all_documents_with_high_utilization(spark):
    rng = random.Random(1)
    tokenizer = load_tokenizer()
    texts = [generate_text(rng, int(rng.expovariate(1 / 15))) for _ in range(400)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]),
        (None, "no id"),
    ]
    docs = create_df(
        spark, [(*row, *PLACEHOLDER_VALUES) for row in [*rows, rows[0]]], SCHEMA
    )
    packed = pack_documents(docs, capacity=64, pool_documents=250)
    pieces = packed.collect()
    sequences = assemble_sequences(packed).collect()

    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequences
    }
    assert max(map(len, sequence_tokens.values())) == 64
    assert sum(map(len, sequence_tokens.values())) == sum(row.length for row in pieces)
    assert len(sequences) <= 1.02 * sum(row.length for row in pieces) / 64 + 2
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected = [
            (n, start, ids[start:end])
            for n, (start, end) in enumerate(pairwise(bounds))
        ]
        actual = [
            (
                row.piece,
                row.start,
                sequence_tokens[row.sequence_id][row.offset :][: row.length].tolist(),
            )
            for row in pieces
            if row.doc_id == doc_id
        ]
        assert sorted(actual) == sorted(expected * (2 if doc_id == 0 else 1))
    assert to_sorted_rows(
        pack_documents(docs.repartition(3), 64, pool_documents=250)
    ) == to_sorted_rows(packed)


def test_single_pool_packing_matches_best_fit_decreasing(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        if best_fit := max(
            (size for size in expected_sizes if size + length <= 64), default=0
        ):
            expected_sizes.remove(best_fit)
        expected_sizes.append(best_fit + length)
    docs = create_df(
        spark, [(n, " a" * (length - 1)) for n, length in enumerate(lengths)], SCHEMA
    )
    sequences = pack_documents(docs, capacity=64).groupBy("sequence_id").sum("length")
    assert sorted(size for _, size in to_sorted_rows(sequences)) == sorted(
        expected_sizes
    )


def test_text_exceeding_chunk_size_is_fully_counted_and_packed(spark):
    text = generate_text(random.Random(6), 150_000)
    ids = load_tokenizer().encode(text, add_special_tokens=False).ids
    docs = create_df(spark, [(1, text)], SCHEMA)
    assert count_tokens(docs, lead_and_paragraphs("text")).first().n_tokens == len(ids)
    token_bytes = b"".join(
        piece for _, piece in to_sorted_rows(pack_documents(docs)["piece", "token_ids"])
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [*ids, 0]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_are_assigned_to_sections_by_attribution_rule(spark, rule):
    rng = random.Random(2)
    tokenizer = load_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *["internationalization of extraordinary tokens " * 3] * 30,
    ]
    lengths = [
        [rng.choice([None, -1, 0, 1, 2, 3, 7, 20]) for _ in range(20)] for _ in texts
    ]
    rows = [
        (n, text, [("part", length) for length in lengths[n]])
        for n, text in enumerate(texts)
    ]
    schema = "doc_id int, text string, sections array<struct<name string, length int>>"
    token_counts = count_tokens(
        create_df(spark, [*rows, (None, "a b", None)], schema), F.col("sections"), rule
    )
    results = {row.doc_id: row for row in token_counts.collect()}

    assert results[None].sections == [(None, 3, 2)]
    for doc_id, text, _ in rows:
        char_sections = [
            n for n, length in enumerate(lengths[doc_id]) for _ in range(length or 0)
        ]
        char_sections += [20] * len(text or "")
        token_sections = [
            char_sections[a:b]
            for a, b in tokenizer.encode(text or "", add_special_tokens=False).offsets
        ]
        choose_section = {
            "first": min,
            "last": max,
            "most": lambda ids: max(ids, key=ids.count),
        }[rule]
        expected = np.bincount(
            np.array(list(map(choose_section, token_sections)), int), minlength=21
        ).tolist()
        actual = [section.n_tokens for section in results[doc_id].sections]
        assert [*actual, 0][:21] == expected and results[doc_id].n_tokens == len(
            token_sections
        )
        assert results[doc_id].n_crossing == sum(
            len(set(ids)) > 1 for ids in token_sections
        )


def test_fields_are_concatenated_before_encoding(spark):
    rows = [(1, "Hel", "lo world", None)] * 2
    records = create_df(
        spark, rows, "doc_id int, title string, text string, n_tokens string"
    )
    actual = count_field_tokens(
        records, ["title", "text", "n_tokens"], separator=""
    ).collect()
    assert (
        actual == [(1, 2, 1, [("title", 3, 1), ("text", 8, 1), ("n_tokens", 0, 0)])] * 2
    )


def test_prose_is_split_into_lead_and_paragraphs(spark):
    docs = create_df(
        spark, [(1, "One two. Three four\nfive", *PLACEHOLDER_VALUES)], SCHEMA
    )
    (row,) = count_tokens(docs, lead_and_paragraphs("text")).collect()
    assert row == (1, 7, 1, [("lead", 9, 3), ("body", 11, 3), ("body", 4, 1)])


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], SCHEMA)
    assert to_sorted_rows(pack_documents(docs)) == []
    assert to_sorted_rows(count_tokens(docs, lead_and_paragraphs("text"))) == []
