"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail a rule, the host is probably spam, so its other documents are
rejected too. A raw failure rate could reject a host based on a single document. Rates are therefore
shrunk towards a beta prior fitted to all hosts, so more extreme rates require more evidence.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.kernels.signals import measure_texts
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, measure

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# SQL predicates on the signals. A base rule rejects the document and counts against its host.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
# These are too weak to reject a document on their own, and only affect the host's failure rate.
HOST_RULES = {
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterized by mean and strength (document pseudo-count)."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Flag documents that pass the base rules and whose host does not exceed `max_failure_rate`.

    Returns one row per input row: `doc_id`, `host`, the `SIGNALS`, `failed_rules`, `base_failed`,
    `host_rate` (the smoothed fraction of the host's documents that fail any rule) and `kept`.

    The signals count words, code points in words, the characters `#*$%&|<>`, non-blank lines,
    duplicates of earlier non-blank lines, and words in repeated 5-grams. Null text has no words.
    Rows with a null host have a null rate and are evaluated on the base rules only. Duplicate rows
    are counted separately, and other columns are ignored. Each text must fit in one worker's
    memory. Empty input returns no rows.
    """
    host = F.col(host) if isinstance(host, str) else host
    texts = docs.select(F.expr("bigint(doc_id)"), host.cast("string"), "text")
    signals = texts.toDF("doc_id", "host", "text").mapInArrow(
        measure_texts, f"doc_id bigint, host string, {' bigint, '.join(SIGNALS)} bigint"
    )
    evaluated = materialize(
        signals.select(
            "*",
            _get_failed_rules({**base_rules, **host_rules}).alias("failed_rules"),
            (F.size(_get_failed_rules(base_rules)) > 0).alias("base_failed"),
        )
    )
    rates = estimate_host_failure_rates(
        evaluated.selectExpr("host", "size(failed_rules) > 0 AS failed")
    )
    is_bad_host = F.coalesce(F.col("host_rate") > max_failure_rate, F.lit(False))
    return skew_safe_join(evaluated, rates, "host", "left").select(
        *evaluated.columns,
        "host_rate",
        (~F.col("base_failed") & ~is_bad_host).alias("kept"),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate `host, failed` rows to per-host `n_docs`, `n_failed` and posterior `host_rate`."""
    host_counts, totals = measure(
        outcomes.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")),
        hosts="count(*)",
        docs="coalesce(sum(n_docs), 0)",
        failed="coalesce(sum(n_failed), 0)",
        docs_squared="sum(pow(n_docs, 2))",
        failed_squared_per_doc="sum(pow(n_failed, 2) / n_docs)",
    )
    mean, strength = _fit_prior(**totals.asDict())
    posterior = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return host_counts.withColumn("host_rate", posterior)


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _get_failed_rules(rules: Mapping[str, str]) -> Column:
    names = [F.when(F.expr(rule), name) for name, rule in rules.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _fit_prior(
    hosts: int,
    docs: int,
    failed: int,
    docs_squared: float,
    failed_squared_per_doc: float,
) -> BetaPrior:
    """Fit the prior by the method of moments, from the variance not explained by sampling noise.

    Uses the ANOVA estimator of the intraclass correlation within hosts. If the data is insufficient
    to estimate it, the strength falls back to that of a uniform prior. The estimated strength is
    capped at the corpus size.
    """
    mean, min_strength = failed / max(docs, 1), 2.0
    if hosts < 2 or docs == hosts or failed in (0, docs):
        return BetaPrior(mean, min_strength)
    ms_between = (failed_squared_per_doc - failed * mean) / (hosts - 1)
    ms_within = (failed - failed_squared_per_doc) / (docs - hosts)
    group_size = (docs - docs_squared / docs) / (hosts - 1)
    strength = (
        group_size * ms_within / (ms_between - ms_within)
        if ms_between > ms_within
        else docs
    )
    return BetaPrior(mean, min(max(strength, min_strength), docs))
