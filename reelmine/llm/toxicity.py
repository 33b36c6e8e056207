"""Toxicity scores from two class-conditional Kneser-Ney bigram models (Kneser and Ney, 1995).

A text is scored by the per-token log-likelihood ratio of the toxic model to the ordinary model:

    P_c(w | v) = (lift_c(v, w) kept(count(v, w)) + backoff(v) Q_c(w)) / Z_c(v)
    Q_c(w)     = (lift_c(w) kept(contexts(w)) + floor) / bigrams

`kept` is the discounted count, which is 0 for a count of 1. `backoff(v)` is the mass discounted
from bigrams starting with v. `floor` is the mass discounted from the words, spread uniformly over
the vocabulary and the unknown word. `contexts(w)` is the continuation count: the number of distinct
words that precede w.

Two independent models would differ by chance on every rare n-gram, and that noise would outweigh
the few insults in a long text, so the classes share their backoff counts. A `lift` converts a
pooled count to a class-specific one, and differs from 1 only given significant evidence; a bigram
without such evidence falls back to the lift of its last word. Terms common to both models cancel
in the ratio and are not stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import budgets
from reelmine.llm.kernels import bigrams as kernel
from reelmine.llm.text import shard_size, unwrap_document, sanitize_text
from reelmine.plans.bloom import broadcast_filter
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import with_row_number
from reelmine.plans.staging import (
    empty_table,
    materialize,
    materialize_counted,
    measure,
    release,
)
from reelmine.sources.writers import write_parquet

_CLASSES = ("toxic", "ordinary")
_ENTRY_SCHEMA = "key bigint, value double, count bigint"


@dataclass(frozen=True)
class Smoothing:
    """The count discount and the significance thresholds for class-specific counts.

    Attributes:
        discount: the amount subtracted from every count above 1.
        min_odds_ratio: the minimum ratio of an n-gram's odds in one class to the expected odds.
        min_evidence: the minimum log-likelihood ratio for that difference to be significant.
    """

    discount: float = 0.75
    min_odds_ratio: float = 4.0
    min_evidence: float = 3.0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount <= 1 <= self.min_odds_ratio and self.min_evidence > 0
        ):
            raise ValueError(
                f"need 0 < discount <= 1 <= odds ratio and some evidence, not {self}"
            )

    def kept(self, count: Column) -> Column:
        """Return the discounted count, or 0 for a count of at most 1."""
        return F.when(count > 1, count - self.discount).otherwise(0.0)

    def leaning(self, toxic: Column, count: Column, expected: Column) -> Column:
        """Return 1 or -1 if `toxic / count` is significantly above or below `expected`, else 0."""
        ratio = self.min_odds_ratio
        min_rate, max_rate = (
            odds / (odds + 1 / expected - 1) for odds in (1 / ratio, ratio)
        )
        clamped_rate = F.least(F.greatest(toxic / count, min_rate), max_rate)
        classes = ((toxic, clamped_rate), (count - toxic, 1 - clamped_rate))
        evidence = sum(
            F.when(n > 0, n * F.ln(n / (count * p))).otherwise(0.0) for n, p in classes
        )
        return (evidence >= self.min_evidence).cast("int") * F.signum(
            toxic - count * expected
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The log-likelihood ratio of the two models, stored as weights to sum over a text's tokens.

    Attributes:
        entries: `key, value, count`: the weight and frequency of a token or bigram.
        entry_count: the number of entries, which grows with the training data.
        per_token: a constant added for every token, including out-of-vocabulary tokens.
        prior: the log odds of a labeled text being toxic.
    """

    entries: DataFrame
    entry_count: int
    per_token: float
    prior: float

    @classmethod
    def learn(
        cls, labeled: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> "ToxicityModel":
        """Train on the full `text` of rows where `toxic` is 1 or 0; ignore other rows and columns.

        Words are lowercased runs of ASCII letters, digits and non-ASCII characters, identified by
        32-bit hashes. A long word is split into two tokens, a stem and a suffix. Null text is
        treated as empty, and duplicate rows are counted separately. With empty or single-class
        input, the two models are identical and only the prior affects the score.
        """
        examples, (text_bytes,) = measure(
            labeled.where("toxic IN (0, 1)").select(
                sanitize_text("text").alias("text"), F.expr("toxic = 1 AS is_toxic")
            ),
            size="sum(octet_length(text) + 1)",
        )
        bigrams, corpus_stats = measure(
            _count_bigrams(examples, text_bytes),
            types="count(*)",
            toxic_types="sum(toxic / count)",
            texts=f"sum(if(context = {kernel.BOUNDARY}, count, 0))",
            toxic_texts=f"sum(if(context = {kernel.BOUNDARY}, toxic, 0))",
        )
        release(examples)
        toxic_count = corpus_stats.toxic_texts or 0
        text_count = corpus_stats.texts or 0
        prior = math.log((toxic_count + 0.5) / (text_count - toxic_count + 1))
        if toxic_count in (0, text_count):
            return cls(empty_table(labeled.sparkSession, _ENTRY_SCHEMA), 0, 0.0, prior)

        estimator = _BigramEstimator(
            smoothing, corpus_stats.toxic_types / corpus_stats.types
        )
        words, totals = estimator.words(bigrams, corpus_stats.types)
        entries, entry_count = materialize_counted(
            estimator.entries(bigrams, words, totals)
        )
        release(bigrams)
        return cls(
            entries, entry_count, math.log(totals["ordinary"] / totals["toxic"]), prior
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        stored = spark.read.schema(
            f"{_ENTRY_SCHEMA}, per_token double, prior double"
        ).parquet(path)
        entries = stored.where("key IS NOT NULL").drop("per_token", "prior")
        header = (
            stored.where("key IS NULL")
            .select("count", "per_token", "prior")
            .dropna()
            .first()
        )
        if not header or header["count"] != entries.count():
            raise ValueError(f"{path} does not hold a whole toxicity model")
        return cls(entries, *header)

    def save(self, path: str) -> None:
        """Write the entries as Parquet, with the other attributes in a null-key header row."""
        header = self.entries.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.entry_count).alias("count"),
            F.lit(self.per_token).alias("per_token"),
            F.lit(self.prior).alias("prior"),
        )
        write_parquet(self.entries.unionByName(header, allowMissingColumns=True), path)

    def score(self, docs: DataFrame, typical_length: int = 100) -> DataFrame:
        """Add `log_ratio`, a `score` from 0 to 1, and `predicted`, which is 1 if `score >= 0.5`.

        `log_ratio` is the toxic minus the ordinary log-likelihood of the full `text`, divided by
        its token count, including the end-of-text token. The score adds the prior, divided by the
        same count, and converts this per-token evidence to a probability for a text of
        `typical_length` tokens.

        A text that is null or has no tokens scores 0. Each text must fit in one worker's memory.
        All rows, including duplicates, and all other columns are preserved; the three outputs
        replace columns with the same names. Empty input produces no rows.
        """
        df = docs.select(
            F.struct("*").alias("document"), sanitize_text("text").alias("text")
        )
        log_ratio = F.col("total") / F.col("n_tokens") + self.per_token
        log_odds = (log_ratio + self.prior / F.col("n_tokens")) * typical_length
        score = F.when(F.col("n_tokens") > 1, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
        outputs = {
            "log_ratio": log_ratio,
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }
        return unwrap_document(self._with_totals(df), outputs)

    def _with_totals(self, df: DataFrame) -> DataFrame:
        """Add `n_tokens` and `total`, the sum of the model entries matching each text.

        The `budgets.MODEL_ENTRIES` most frequent entries are broadcast. The rest are joined to the
        keys that pass a Bloom filter, once per distinct text.
        """
        limit = budgets.MODEL_ENTRIES.get(df.sparkSession)
        if self.entry_count <= limit:
            return df.select("*", _look_up_entries(self.entries).alias("found")).select(
                "*", "found.*"
            )
        ranked = with_row_number(self.entries, [F.desc("count"), "key"], "place")
        rare = ranked.where(f"place > {limit}").select("key", "value")
        lookup = _look_up_entries(
            ranked.where(f"place <= {limit}"), rare, self.entry_count - limit
        )
        df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        texts = materialize(
            df.select("digest", lookup.alias("found")).dropDuplicates(["digest"])
        )
        missing = texts.select("digest", F.explode("found.missing").alias("key"))
        rare_sums = (
            skew_safe_join(missing, rare, "key")
            .groupBy("digest")
            .agg(F.expr("sum(value) rest"))
        )
        totals = texts.join(rare_sums, "digest", "left").selectExpr(
            "digest", "found.n_tokens", "found.total + coalesce(rest, 0D) AS total"
        )
        return skew_safe_join(df.drop("text"), totals, "digest")


@dataclass(frozen=True)
class _BigramEstimator:
    """Builds model entries from counts; `toxic_share` is the toxic fraction of distinct bigrams."""

    smoothing: Smoothing
    toxic_share: float

    def words(
        self, bigrams: DataFrame, num_types: int
    ) -> tuple[DataFrame, dict[str, float]]:
        """Return each word's toxic `share` (if significant) and per-class Q, plus the sums of Q.

        Each distinct bigram adds 1 to a word's continuation count, split between the classes in
        proportion to its occurrences, so duplicates of a text add no further evidence.
        """
        toxic = F.col("toxic")
        count = F.col("count")
        expected = F.lit(self.toxic_share)
        is_significant = self.smoothing.leaning(toxic, count, expected) != 0
        word_counts = (
            bigrams.groupBy("word")
            .agg(F.count("*").alias("count"), F.sum(toxic / count).alias("toxic"))
            .select(
                "word",
                "count",
                F.when(is_significant, _smoothed_share(expected)).alias("share"),
            )
        )
        words, sums = measure(
            word_counts.withColumns(
                {"kept": self.smoothing.kept(count), **self._class_counts()}
            ),
            words="count(*)",
            **{name: f"sum({name})" for name in ("kept", *_CLASSES)},
        )
        discount_mass = num_types - sums.kept
        backoff_probs = {
            f"q_{name}": (F.col(name) + discount_mass / (sums.words + 1)) / num_types
            for name in _CLASSES
        }
        totals = {name: (sums[name] + discount_mass) / num_types for name in _CLASSES}
        return words.withColumns(backoff_probs).drop("kept", *_CLASSES), totals

    def entries(
        self, bigrams: DataFrame, words: DataFrame, totals: dict[str, float]
    ) -> DataFrame:
        """Decompose ln(P_toxic(w | v) / P_ordinary(w | v)) into word, context and bigram terms."""
        significant_words = materialize(words.where("share IS NOT NULL"))
        repeated = materialize(
            self._with_shares(bigrams.where("count > 1"), significant_words)
        )
        singletons = bigrams.where("count = 1").select(
            "context", "word", "count", F.lit(None)
        )
        bigrams = repeated.union(singletons).withColumns(self._class_counts())
        contexts = materialize(
            bigrams.groupBy("context")
            .agg(
                F.sum("count").alias("count"),
                F.sum(F.col("count") - self.smoothing.kept(F.col("count"))).alias(
                    "backoff"
                ),
                *[F.sum(name).alias(name) for name in _CLASSES],
            )
            .where("backoff < count")
        )
        significant = bigrams.where("share IS NOT NULL").drop("share")
        significant = skew_safe_join(
            significant, contexts.select("context", "backoff"), "context"
        )
        significant = skew_safe_join(significant, words.drop("count"), "word")

        def to_entries(df: DataFrame, key: str, template: str) -> DataFrame:
            toxic, ordinary = (
                template.format(c=name, total=totals[name]) for name in _CLASSES
            )
            return df.selectExpr(
                f"{key} AS key", f"ln(({toxic}) / ({ordinary})) value", "count"
            )

        # Every token is predicted once and is a context once, so both its terms share one key.
        return (
            to_entries(significant_words, "word", "q_{c}")
            .union(to_entries(contexts, "context", "1 / ({c} / {total!r}D + backoff)"))
            .union(
                to_entries(
                    significant,
                    "shiftleft(context, 32) | word",
                    "{c} / q_{c} + backoff",
                )
            )
            .groupBy("key")
            .agg(F.sum("value").alias("value"), F.max("count").alias("count"))
        )

    def _with_shares(
        self, bigrams: DataFrame, significant_words: DataFrame
    ) -> DataFrame:
        """Return `context, word, count, share`; the toxic share is null without enough evidence.

        A bigram gets its own share only if its counts and its distinct surrounding contexts
        (`settings`) favor the same class. Without this check, ordinary phrases in a heavily
        duplicated toxic text would all be learned as toxic.
        """
        expected = F.coalesce("share", F.lit(self.toxic_share))
        count_sign = self.smoothing.leaning(F.col("toxic"), F.col("count"), expected)
        settings_sign = self.smoothing.leaning(
            F.col("toxic_settings"), F.col("settings"), expected
        )
        bigram_share = F.when(count_sign * settings_sign > 0, _smoothed_share(expected))
        return skew_safe_join(
            bigrams, significant_words.select("word", "share"), "word", "left"
        ).select(
            "context", "word", "count", F.coalesce(bigram_share, "share").alias("share")
        )

    def _class_counts(self) -> dict[str, Column]:
        """Return the discounted `count` times each class's lift, derived from the toxic `share`."""
        share = F.coalesce("share", F.lit(self.toxic_share))
        discount = self.smoothing.kept
        return {
            "toxic": discount(F.col("count")) * share / self.toxic_share,
            "ordinary": discount(F.col("count")) * (1 - share) / (1 - self.toxic_share),
        }


def _count_bigrams(examples: DataFrame, text_bytes: int | None) -> DataFrame:
    """Count occurrences and distinct `settings` per `context, word`, overall and in toxic texts."""
    spark = examples.sparkSession
    num_buckets = budgets.BUCKET_TEXT.tasks_for(spark, text_bytes)
    count_partition = partial(
        kernel.count_bigrams, size=shard_size(spark), buckets=num_buckets
    )
    return (
        examples.mapInArrow(count_partition, "bucket int, length bigint, counts binary")
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            kernel.add_up_bucket, "key long, count long, toxic long, settings long"
        )
        .selectExpr(
            "shiftrightunsigned(key, 32) AS context",
            f"key & {(1 << 32) - 1} AS word",
            "count",
            "toxic",
            "bit_count(settings) AS settings",
            f"bit_count(shiftrightunsigned(settings, {kernel.SETTING_BITS})) AS toxic_settings",
        )
    )


def _smoothed_share(expected: Column) -> Column:
    """Smooth the toxic share with one pseudo-count at the `expected` rate so it is never 0 or 1."""
    return (F.col("toxic") + expected) / (F.col("count") + 1)


def _look_up_entries(
    entries: DataFrame, rare: DataFrame | None = None, rare_count: int = 0
) -> Column:
    """Broadcast `entries` and apply `kernel.sum_model_entries` to the `text` column."""
    table = entries.select("key", "value").toArrow()
    entries_bc = entries.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in table]
    )
    bloom_filter = rare and broadcast_filter(
        rare.select("key").mapInArrow(kernel.spread_keys, "hash bigint"), rare_count
    )

    @F.arrow_udf("n_tokens bigint, total double, missing array<bigint>")
    def sum_entries(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel.sum_model_entries(texts, entries_bc, bloom_filter)

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return sum_entries.asNondeterministic()("text")
