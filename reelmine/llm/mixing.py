"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated in full as many times as its target allows, and the remainder is sampled
from documents whose hash is below a threshold. The threshold is found using histograms of size by
hash, so documents are never sorted and a large source is never collected in one task. Thresholds
are monotonic in the target, so the mix for a smaller budget is a subset of that for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.text import word_count
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.ordering import with_row_number
from reelmine.plans.staging import materialize, measure, stores_only_result

# Bit width of the sampling hash (`place`). Each histogram level resolves a fifth of the bits.
_PLACE_BITS, _BUCKET_BITS = 60, 12
# Wrap the source in a struct to make the join key null-safe.
_KEY = "struct(string(source) AS source) AS key"


@dataclass(frozen=True)
class MeasuredCorpus:
    """Precomputed document sizes, reusable for planning multiple mixes.

    Rows with a null source are treated as a separate source, and a null text has size 0. Rows with
    the same id and text have the same hash, so they are sampled equally often. Very long texts are
    measured and sampled in full. Empty input produces an empty mix.

    Attributes:
        sizes: `doc_id, key, size, place` for every row, where `place` is the sampling hash.
        histogram: the total `size` per source and hash bucket.
    """

    sizes: DataFrame
    histogram: DataFrame
    seed: int

    @classmethod
    def of(
        cls, docs: DataFrame, size: Column | None = None, seed: int = 0
    ) -> "MeasuredCorpus":
        """Measure `doc_id, source, text` rows by word count or a custom `size`, such as tokens."""
        size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
            "bigint"
        )
        sizes = materialize(
            docs.select(
                "doc_id", F.expr(_KEY), size.alias("size"), _sampling_hash(seed)
            )
        )
        return cls(
            sizes, materialize(_histogram(sizes, _PLACE_BITS - _BUCKET_BITS)), seed
        )

    def sources(self) -> DataFrame:
        """Return the total size of each source as `source, source_size`."""
        return self.histogram.groupBy("key.source").agg(
            F.sum("size").alias("source_size")
        )

    def mix(self, weights: DataFrame, share: float, max_repeats: float) -> "Mix":
        """Plan a mix of `share` times the corpus size, allocated by `source, weight` rows.

        Each target is capped at `max_repeats` times its source size, and the excess is redistributed
        by weight. Sources without a positive weight are not sampled. Multiple weights for the same
        source are summed.
        """
        weights = weights.groupBy(F.expr(_KEY)).agg(
            F.expr("sum(double(weight)) AS weight")
        )
        sources = materialize(
            self.sources()
            .selectExpr(_KEY, "source_size")
            .join(weights, "key", "left")
            .withColumn("weight", F.expr("greatest(weight, 0)"))
            .withColumn("ceiling", F.col("source_size") * float(max_repeats))
        )
        target = F.least(F.col("weight") * _size_per_weight(sources, share), "ceiling")
        targets = (
            sources.select("key", "source_size", target.alias("target"))
            .withColumn("passes", F.expr("floor(target / greatest(source_size, 1))"))
            .withColumn("missing", F.expr("target - passes * source_size"))
        )
        return Mix(self, _add_sampling_thresholds(targets, self))


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document in a corpus.

    Documents are never split, so a source deviates from its target by at most half a document.

    Attributes:
        sources: `key, source_size, target`, the number of full `passes` and the hash `threshold`
            for the final partial pass.
    """

    corpus: MeasuredCorpus
    sources: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source, copies` for every row."""
        return self._with_copies(self.corpus.sizes).selectExpr(
            *"doc_id size source_size target".split(),
            "size * copies AS taken",
            "key.*",
            "copies"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Sample the measured `docs`, emitting each row with all its columns once per planned copy."""
        hashed_docs = docs.select(
            F.expr(_KEY),
            _sampling_hash(self.corpus.seed),
            F.struct("*").alias("document"),
        )
        exploded_copies = F.explode(
            F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        )
        return (
            self._with_copies(hashed_docs)
            .select("document", exploded_copies)
            .select("document.*")
        )

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        copies = F.expr("passes + int(place < threshold)")
        return skew_safe_join(hashed_docs, self.sources, "key").withColumn(
            "copies", copies
        )


def assign_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by name, nulls last."""
    ranked = with_row_number(
        sources.select("source"), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def _sampling_hash(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(doc_hash, 64 - _PLACE_BITS).alias("place")


def _histogram(sizes: DataFrame, shift: int) -> DataFrame:
    """Aggregate the total `size` and the `lowest` and `highest` hash per source and bucket."""
    return sizes.groupBy("key", F.shiftright("place", shift).alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("place").alias("lowest"),
        F.max("place").alias("highest"),
    )


def _size_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the target size per unit of weight, iterating until no more sources hit their cap."""
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= F.col("ceiling")
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, F.col("ceiling")).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return scale
        scale = next_scale


@stores_only_result
def _add_sampling_thresholds(targets: DataFrame, corpus: MeasuredCorpus) -> DataFrame:
    """Add each source's hash `threshold` by iterative histogram refinement.

    Only the bucket where the cumulative size reaches `missing` is refined. The search ends at a
    single document, which is included if that brings the source closer to its target.
    """
    pending = targets.where("missing > 0").select("key", "missing")
    histogram, thresholds = corpus.histogram, []
    for shift in range(_PLACE_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        preceding_size = F.expr(
            "sum(size) OVER (PARTITION BY key ORDER BY bucket) - size"
        )
        boundaries, bucket_stats = measure(
            histogram.join(pending, "key")
            .withColumn("missing", F.col("missing") - preceding_size)
            .where("missing >= 0 AND missing < size"),
            remain="count_if(lowest < highest)",
        )
        resolved = boundaries.where("lowest = highest")
        thresholds.append(
            resolved.selectExpr("key", "lowest + int(2 * missing > size) AS threshold")
        )
        if not bucket_stats.remain:
            break
        unresolved = boundaries.where("lowest < highest").select(
            "key", "missing", "lowest", "highest"
        )
        boundary_docs = skew_safe_join(corpus.sizes, unresolved, "key").where(
            "place BETWEEN lowest AND highest"
        )
        histogram = _histogram(boundary_docs, shift - _BUCKET_BITS)
        pending = unresolved["key", "missing"]
    return (
        targets.drop("missing")
        .join(union_all(thresholds), "key", "left")
        .fillna({"threshold": 0})
    )
