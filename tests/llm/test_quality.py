"""Test quality signals and host-level filtering against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from reelmine.llm.quality import (
    SIGNALS,
    evaluate_document_quality,
    estimate_host_failure_rates,
    url_host,
)
from reelmine.llm.queries import quality_verdicts
from reelmine.llm.tables import SCHEMAS
from reelmine.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    PLACEHOLDER_VALUES,
    generate_text,
    split_words,
)
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"doc_id bigint, source string, text string, {CONFLICTING_COLUMNS}"


def compute_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    signals = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return *signals, len(repeated_positions), failed


def test_signals_match_reference_implementation(spark):
    rng = random.Random(3)
    lines = [generate_text(rng, rng.randint(0, 12), 9) for _ in range(25)]
    lines += ["a #b* <|>", "a #b* <|> "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "go " * 5,
        "go " * 6,
        "a b c d",
        "e a b c d e",
        generate_text(rng, 150_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = evaluate_document_quality(
        create_df(
            spark,
            [(doc_id, None, text, *PLACEHOLDER_VALUES) for doc_id, text in rows],
            SCHEMA,
        )
    )
    expected = [
        (doc_id, *signals, not signals[-1])
        for doc_id, text in rows
        for signals in [compute_quality_signals(text)]
    ]
    assert_same_rows(
        result_df.select("doc_id", *SIGNALS, "base_failed", "kept"), expected
    )


def test_rejects_failing_host_only_with_enough_samples(spark):
    passing_text = " ".join(f"word{i}" for i in range(30))
    outcomes = {f"site{i}": (3 + i % 5, 45) for i in range(30)} | {
        "spam": (45, 5),
        "new": (2, 1),
    }
    rows = [
        (0, f"https://WWW.{host}.example/{i}", text, *PLACEHOLDER_VALUES)
        for host, (num_failed, num_passed) in outcomes.items()
        for i, text in enumerate(["short"] * num_failed + [passing_text] * num_passed)
    ]
    result_df = evaluate_document_quality(
        create_df(spark, rows, SCHEMA), url_host("source")
    )
    kept_by_host = to_dict(
        result_df.where("NOT base_failed").select("host", "kept").distinct()
    )
    assert kept_by_host == {f"{host}.example": host != "spam" for host in outcomes}


def test_quality_verdicts_match_anova_reference(spark, tmp_path):
    rng = np.random.default_rng(9)
    host_samples = [rng.random(rng.integers(1, 40)) < rng.beta(2, 3) for _ in range(50)]
    outcomes = np.concatenate(host_samples)
    sizes = np.array(list(map(len, host_samples)))
    ms_between = (
        sum(
            len(sample) * (sample.mean() - outcomes.mean()) ** 2
            for sample in host_samples
        )
        / 49
    )
    ms_within = sum(len(sample) * sample.var() for sample in host_samples) / (
        len(outcomes) - 50
    )
    effective_group_size = (sizes.sum() - sizes @ sizes / sizes.sum()) / 49
    prior_strength = (ms_between + (effective_group_size - 1) * ms_within) / (
        ms_between - ms_within
    ) - 1
    rates = [
        (sample.sum() + prior_strength * outcomes.mean())
        / (len(sample) + prior_strength)
        for sample in host_samples
    ]

    passing_text = " ".join(f"word{i}" for i in range(30))
    docs = list(
        enumerate(
            (host, bool(failed))
            for host, sample in enumerate(host_samples)
            for failed in sample
        )
    )
    rows = [
        (doc_id, "short" if failed else passing_text, "en", f"host{host}")
        for doc_id, (host, failed) in docs
    ]
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    expected = [
        (doc_id, rates[host], not failed and rates[host] <= 0.5)
        for doc_id, (host, failed) in docs
    ]
    assert any(not failed and rates[host] > 0.5 for _, (host, failed) in docs)
    result_df = quality_verdicts(spark, str(tmp_path))
    assert_same_rows(result_df.select("doc_id", "host_rate", "kept"), expected)


def test_fitted_prior_recovers_true_beta_distribution(spark):
    rng = random.Random(4)
    rates = [rng.betavariate(2, 8) for _ in range(3_000)]
    rows = [
        (str(i), rng.random() < rate)
        for i, rate in enumerate(rates)
        for _ in range(1 + i % 30)
    ]
    for host in estimate_host_failure_rates(
        create_df(spark, rows, "host string, failed boolean")
    ).collect():
        assert host.host_rate == pytest.approx(
            (host.n_failed + 2) / (host.n_docs + 10), abs=0.02
        )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(evaluate_document_quality(create_df(spark, [], SCHEMA))) == []
