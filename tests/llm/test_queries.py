"""Tests for the built-in corpus queries and the pipeline on the provided tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmine.llm import queries, queries_sql
from reelmine.llm.tables import SCHEMAS, read_table
from reelmine.plans.staging import materialize
from reelmine.sources.tables import table_path
from tests.llm.corpus import load_tokenizer, split_words
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Return a column's values, keyed by the table's first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def token_ids(small_dir) -> dict[int, list[int]]:
    texts = read_column(small_dir, "documents", "text")
    tokenizer = load_tokenizer()
    return {
        key: tokenizer.encode(text, add_special_tokens=False).ids
        for key, text in texts.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_lines",
        "near_duplicate_groups",
        "benchmark_matches",
        "filter_interactions",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(small_dir, table)}'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, small_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_packed_piece_checksums_match_token_ids(spark, small_dir, token_ids):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        ids = np.array([*token_ids[piece.doc_id], 0], "<u4")[piece.start :][
            : piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(ids) and piece.offset + piece.length <= 2048
        )
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2


def test_section_token_counts_sum_to_document_total(spark, small_dir, token_ids):
    rows = queries.section_token_counts(spark, small_dir).collect()
    assert {row.doc_id: sum(row.section_tokens) for row in rows} == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }


def test_most_documents_pass_quality_rules(spark, small_dir):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    assert all(row.kept != row.base_failed for row in rows)
    assert 0.8 < np.mean([row.kept for row in rows]) < 1


def test_every_article_is_extracted(spark, medium_dir):
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, page in read_column(medium_dir, "pages", "html").items()
        for article in re.findall("<article>(.*)</article>", page, re.DOTALL)
    }
    assert to_dict(queries.main_texts(spark, medium_dir)["page_id", "text"]) == expected


def test_source_mix_is_within_tolerance_of_targets(spark, medium_dir):
    by_source = queries.source_mix(spark, medium_dir).groupBy("source", "target")
    for _, target, max_size, sampled in by_source.agg(
        F.max("size"), F.sum("taken")
    ).collect():
        assert abs(sampled - target) <= max_size / 2


def test_nearest_embeddings_meet_recall_target(spark, medium_dir):
    vectors = read_column(medium_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = {
        (query, neighbor)
        for query in ids[ids % 20 == 0]
        for neighbor in ids[ids != query][
            np.argsort(-matrix[ids != query] @ vectors[query])[:20]
        ]
    }
    actual = set(
        to_sorted_rows(
            queries.nearest_embeddings(spark, medium_dir)["query_id", "vec_id"]
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_language_identification_accuracy_on_holdout(spark, medium_dir):
    languages = read_column(medium_dir, "documents", "lang")
    rows = queries.predicted_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, tables_dir):
    data_dir = f"{tables_dir}/sf0.1"
    labels = read_column(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column(data_dir, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.9


def test_every_pipeline_stage_takes_effect(spark, small_dir):
    texts = read_column(small_dir, "documents", "text")
    source_id = max(texts, key=lambda doc_id: len(set(split_words(texts[doc_id]))))
    # Synthetic rows: text with no letters, an exact duplicate of a real row, and a rewrapped copy.
    injected_texts = {
        9001: "12 34 ###",
        9002: texts[source_id],
        9003: re.sub(
            r"((?:\S+ ){11}\S+) ", "\\1\n", texts[source_id].replace("\n", " ")
        ),
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = read_table(spark, small_dir, "documents").union(
        create_df(spark, rows, SCHEMAS["documents"])
    )
    schema, id_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, small_dir))
        first_pieces = docs.where("piece = 0") if "piece" in docs.columns else docs
        id_counts.append(
            Counter(
                doc_id for (doc_id,) in to_sorted_rows(first_pieces.select("doc_id"))
            )
        )

    assert [sorted(injected_texts.keys() & ids) for ids in id_counts[:3]] == [
        [9002, 9003],
        [9003],
        [],
    ]
    assert id_counts[0].keys() >= texts.keys() and source_id in id_counts[2]
    assert (
        set(id_counts[3].values()) == {1, 2}
        and id_counts[3].keys() < id_counts[2].keys()
    )
    assert id_counts[4] == id_counts[3]
