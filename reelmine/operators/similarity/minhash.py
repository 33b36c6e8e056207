"""MinHash signatures and banded locality-sensitive hashing (LSH) of `set_id, member` rows.

Members are bigints. See Broder (1997), and Leskovec, Rajaraman and Ullman (2014), chapter 3.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.signatures import sign_runs
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.operators.similarity.overlap import OverlapRule, normalize_pair_order
from reelmine.plans.bloom import bloom_prefilter
from reelmine.plans.joins import skew_safe_join, union_all
from reelmine.plans.products import pair_sums
from reelmine.plans.staging import materialize, materialize_counted, measure

SIGNATURE_LENGTH = 168

_PRIME = 2**31 - 1


class LinearHash(NamedTuple):
    """The hash function `(factor * x + offset) mod prime`. The prime must be below 2^31."""

    factor: int
    offset: int
    prime: int = _PRIME


def standard_hashes(count: int = SIGNATURE_LENGTH) -> list[LinearHash]:
    """Build fixed hashes from the powers of two primitive roots, so signatures stay comparable."""
    return [
        LinearHash(pow(48271, exponent, _PRIME), pow(16807, exponent, _PRIME))
        for exponent in range(1, count + 1)
    ]


def signatures(
    members_df: DataFrame,
    hashes: Sequence[LinearHash] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return `set_id, signature`, with the minimum of each hash function over the set's members.

    If `buckets` is given, every hash value is first reduced modulo that number.

    Most sets are smaller than a signature, so rows are shuffled before hashing. Range partitioning
    by set and member splits a large set across tasks, whose partial signatures are then merged.
    Duplicate rows do not affect the result but land in the same partition, so deduplicate first if
    there can be many.
    """
    kernel = partial(
        sign_runs, hashes=list(map(tuple, hashes or standard_hashes())), buckets=buckets
    )
    signatures_df = materialize(
        members_df.selectExpr(
            "CAST(set_id AS BIGINT) AS set_id", "CAST(member AS BIGINT) AS member"
        )
        .repartitionByRange("set_id", "member")
        .sortWithinPartitions("set_id")
        .mapInArrow(kernel, "set_id bigint, signature array<bigint>, partial boolean")
    )
    merged_df = (
        signatures_df.where("partial")
        .selectExpr("set_id", "posexplode(signature) AS (position, value)")
        .groupBy("set_id", "position")
        .agg(F.expr("min(value) AS value"))
        .groupBy("set_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, value))).value AS signature"
            )
        )
    )
    return (
        signatures_df.where("NOT partial")
        .drop("partial")
        .unionByName(materialize(merged_df))
    )


def split_into_bands(signatures_df: DataFrame, band_count: int) -> DataFrame:
    """Explode `signature` into one row per contiguous band: `band_no` from 0, and `band_values`."""
    error = f"raise_error('the signature length is not a multiple of {band_count}')"
    width = f"if(size(signature) % {band_count} = 0, size(signature) DIV {band_count}, {error})"
    return (
        signatures_df.selectExpr("*", f"{width} AS width")
        .selectExpr("*", f"explode(sequence(0, {band_count - 1})) AS band_no")
        .withColumn(
            "band_values", F.expr("slice(signature, band_no * width + 1, width)")
        )
        .drop("signature", "width")
    )


def bucket_report(signatures_df: DataFrame, band_count: int) -> DataFrame:
    """Return `band_no, first_set, set_count, band_values` for buckets with two or more sets."""
    return (
        split_into_bands(signatures_df, band_count)
        .groupBy("band_no", "band_values")
        .agg(F.expr("min(set_id) AS first_set"), F.expr("count(*) AS set_count"))
        .where("set_count >= 2")
        .select("band_no", "first_set", "set_count", "band_values")
    )


@dataclass(frozen=True)
class Buckets:
    """LSH buckets containing two or more sets, for one or more band configurations.

    Attributes:
        entries: `bucket, bucket_size, band_count, set_id, size`. A bucket is keyed by its
            band count, band number and minimum set ID.
        band_counts: the number of bands in each configuration.
        largest: the maximum `bucket_size`.
    """

    entries: DataFrame
    band_counts: Sequence[int]
    largest: int

    @classmethod
    def of(
        cls,
        sets: DistinctSets,
        band_counts: Sequence[int],
        signatures_df: DataFrame | None = None,
    ) -> "Buckets":
        """Bucket the deduplicated sets using `signatures_df`, or standard signatures if omitted."""
        if signatures_df is None:
            signatures_df = signatures(sets.members)
        keys = ["band_count", "band_no", "band_values"]
        bands_df = union_all(
            split_into_bands(
                signatures_df.select("set_id", "signature"), count
            ).selectExpr("*", f"{count} AS band_count")
            for count in band_counts
        )
        sizes_df = sets.originals.select("set_id", "size")
        bands_df = materialize(
            _filter_possible_duplicates(bands_df, keys).join(sizes_df, "set_id")
        )
        shared_buckets_df = materialize(
            bands_df.groupBy(*keys)
            .agg(F.expr("count(*) AS bucket_size"), F.expr("min(set_id) AS first_set"))
            .where("bucket_size >= 2")
        )
        entries_df, metrics = measure(
            skew_safe_join(bands_df, shared_buckets_df, keys).selectExpr(
                "struct(band_count, band_no, first_set) AS bucket",
                "bucket_size",
                "band_count",
                "set_id",
                "size",
            ),
            largest="max(bucket_size)",
        )
        return cls(entries_df, band_counts, metrics.largest or 0)

    def pairs(self, rule: OverlapRule = OverlapRule()) -> DataFrame:
        """Find pairs of sets that share a bucket, excluding those whose sizes alone violate `rule`.

        Returns `set_a < set_b` and, for each band count n, a shared bucket count in `matches_<n>`.
        """
        flags = [
            f"CAST(band_count = {n} AS TINYINT) AS in_{n}" for n in self.band_counts
        ]
        match_columns = {f"matches_{n}": [f"in_{n}"] for n in self.band_counts}
        pairs_df = pair_sums(
            self.entries.selectExpr("bucket", "set_id AS id", "size", *flags),
            ["bucket"],
            match_columns,
            carry=["left_size", "right_size"],
            max_growth=rule.max_growth,
        )
        count_exprs = [f"CAST({name} AS INT) AS {name}" for name in match_columns]
        return normalize_pair_order(pairs_df, *count_exprs).drop("size_a", "size_b")


def _filter_possible_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that are duplicates on `columns`, plus a few false positives.

    Few buckets are shared, so only a digest of each band is shuffled to find the candidates.
    """
    rows = rows.withColumn("digest", F.xxhash64(*columns))
    counts_df = rows.select("digest").repartition("digest").groupBy("digest").count()
    duplicate_digests_df, count = materialize_counted(
        counts_df.where("count >= 2").drop("count")
    )
    return bloom_prefilter(rows, duplicate_digests_df, count).drop("digest")
