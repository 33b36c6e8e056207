"""Versioned Parquet tables with upsert support for the incremental and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine import filesystem
from reelmine.plans.bloom import bloom_prefilter, bloom_anti_join
from reelmine.plans.joins import union_all
from reelmine.plans.staging import empty_table


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a snapshot plus versioned change batches.

    Each update writes only its own rows to a separate directory and is committed once Spark writes
    the `_SUCCESS` marker. An update that computes version n from `read(before=n)` is therefore
    safe to interrupt and retry. Old versions are retained.

    Attributes:
        key: the upsert key columns. Without a key, batches are append-only.
        snapshot_every: the number of change batches allowed before compaction into a snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    snapshot_every: int = 16

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted({*self._complete("snapshots"), *self._complete("changes")})

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Write `df` as a full snapshot at `version` and return the written rows."""
        return self._write("snapshots", version, df)

    def merge(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert `df` (at most one row per key) as `version` and return the written rows."""
        _, batch_versions = self._parts(version)
        if len(batch_versions) >= self.snapshot_every:
            self.replace(batch_versions[-1], self.read(before=version))
        return self._write("changes", version, df)

    def accumulate(self, version: int, increments: DataFrame) -> DataFrame:
        """Add numeric `increments` to the stored values by key and return the new totals."""
        stored = self.read(before=version).join(increments, list(self.key), "left_semi")
        sums = [
            F.sum(column).alias(column)
            for column in stored.columns
            if column not in self.key
        ]
        return self.merge(
            version, stored.unionByName(increments).groupBy(*self.key).agg(*sums)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version `before`."""
        return self._combined(self._scans(before))

    def lookup(
        self, keys: DataFrame, key_count: int, before: int | None = None
    ) -> DataFrame:
        """Read the rows matching `keys`, using a Bloom filter to avoid a full-table shuffle."""
        scans = self._scans(before)
        scans[:1] = [bloom_prefilter(base_df, keys, key_count) for base_df in scans[:1]]
        df = self._combined(scans)
        return df.join(keys, keys.columns, "left_semi").select(*df.columns)

    def read_columns(self, *value_columns: str) -> DataFrame:
        """Read the key and `value_columns` of the current rows without shuffling unchanged rows."""
        columns = [*self.key, *value_columns]
        scans = self._scans(None)
        if len(scans) < 2 or not self.key:
            return self._combined(scans).select(columns)
        changed_keys = union_all(scans[1:]).select(*self.key)
        unchanged = bloom_anti_join(
            scans[0].select(columns), changed_keys, changed_keys.count()
        )
        return unchanged.unionByName(self._latest(scans[1:]).select(columns))

    def _scans(self, before: int | None) -> list[DataFrame]:
        snapshot_versions, batch_versions = self._parts(before)
        scans = [self._scan("snapshots", version) for version in snapshot_versions]
        return scans + [self._scan("changes", version) for version in batch_versions]

    def _combined(self, scans: list[DataFrame]) -> DataFrame:
        if not scans:
            return empty_table(self.spark, self.schema)
        if len(scans) == 1 or not self.key:
            return union_all(scans)
        # The base version is by far the largest, so use an anti join to avoid aggregating it.
        changed = self._latest(scans[1:])
        unchanged = scans[0].join(changed, list(self.key), "left_anti")
        return unchanged.unionByName(changed).select(*scans[0].columns)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (if any) and later batch versions below `before`."""
        end = float("inf") if before is None else before
        snapshot = [
            version for version in self._complete("snapshots") if version < end
        ][-1:]
        start = max(snapshot, default=-1)
        return snapshot, [
            version for version in self._complete("changes") if start < version < end
        ]

    def _latest(self, batches: list[DataFrame]) -> DataFrame:
        if len(batches) == 1:
            return batches[0]
        value_columns = ", ".join(
            column for column in batches[0].columns if column not in self.key
        )
        ordered = (
            batch.withColumn("_order", F.lit(order))
            for order, batch in enumerate(batches)
        )
        return (
            union_all(ordered)
            .groupBy(*self.key)
            .agg(F.expr(f"max_by(struct({value_columns}), _order) AS latest"))
            .select(*self.key, "latest.*")
        )

    def _complete(self, kind: str) -> list[int]:
        markers = filesystem.glob(self.spark, f"{self.path}/{kind}/*/_SUCCESS")
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def _scan(self, kind: str, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(kind, version))

    def _write(self, kind: str, version: int, df: DataFrame) -> DataFrame:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(kind, version))
        return self._scan(kind, version)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/{version:010d}"
