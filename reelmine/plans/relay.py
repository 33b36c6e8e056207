"""Iterative message passing between blocks that shuffles only cross-block messages.

`Blocks.deliver` shuffles every message, because a DataFrame loses its partitioning after a Python
step. A pair RDD preserves it. Here each step's output is cached for the next step, which reads a
block's messages to itself locally. Lost cache partitions are recomputed from the shuffle files.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from reelmine.kernels.arrays import compress, decompress
from reelmine.plans.blocks import Blocks

Step = Callable[[pa.Table, pa.Table], pa.Table]

# Number of most recent steps whose output messages stay cached.
_CACHED_STEPS = 2
# Maximum result rows per serialized Arrow batch passed to Spark.
_ROWS_PER_PAGE = 1 << 16


class Relay:
    """Passes messages between named block sets that share the same addresses.

    The first column of a message must be `target`.
    """

    def __init__(self, sides: Mapping[str, Blocks], schema: pa.Schema) -> None:
        first_side = next(iter(sides.values()))
        partition_ids = {
            address: index for index, address in enumerate(first_side.addresses)
        }
        self._spark = first_side.rows.sparkSession
        self._schema = schema
        self._partitioning = first_side.count, partition_ids.get
        self._blocks = {name: self._cached(side) for name, side in sides.items()}
        self._shuffles: list[RDD] = []
        self._outputs: list[RDD] = []

    def pass_on(self, side: str, messages: DataFrame | RDD, step: Step) -> RDD:
        """Eagerly apply `step` as in `Blocks.deliver` and return the messages for the next step."""
        output = self._run(side, messages, step, _iter_tuples).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        local = output.filter(lambda keyed: keyed[0] == keyed[1][0])
        remote = self._routed(
            output.filter(lambda keyed: keyed[0] != keyed[1][0]).values()
        )
        # Run an action to force the shuffle write, after which older outputs can be unpersisted.
        remote.isEmpty()
        self._shuffles.append(remote)
        self._outputs.append(output)
        self._keep_outputs(_CACHED_STEPS)
        return local.union(remote)

    def results(
        self, side: str, messages: DataFrame | RDD, step: Step, schema: str
    ) -> DataFrame:
        """Return the output of the final `step`. Materialize it before calling `forget`."""
        pages = self._run(side, messages, step, _serialize_pages)
        pages_df = self._spark.createDataFrame(pages, "block int, page binary")
        return pages_df.mapInArrow(_deserialize_pages, schema)

    def forget(self) -> None:
        """Release the cached outputs and shuffle files of all previous steps."""
        while self._shuffles:
            self._shuffles.pop().cleanShuffleDependencies()
        self._keep_outputs(0)

    def close(self) -> None:
        """Release the cached outputs and shuffle files, and unpersist the blocks."""
        self.forget()
        for blocks in self._blocks.values():
            blocks.unpersist()

    def _cached(self, side: Blocks) -> RDD:
        compressed = side.rows.select("block", "packed").rdd.mapValues(compress)
        partitioned = compressed.partitionBy(*self._partitioning).mapValues(bytes)
        return partitioned.persist(StorageLevel.MEMORY_AND_DISK)

    def _routed(self, rows: RDD) -> RDD:
        return rows.map(lambda row: (row[0], tuple(row))).partitionBy(
            *self._partitioning
        )

    def _run(
        self, side: str, messages: DataFrame | RDD, step: Step, listing: Callable
    ) -> RDD:
        if isinstance(messages, DataFrame):
            messages = self._routed(messages.rdd)
        combined = self._blocks[side].union(messages).partitionBy(*self._partitioning)
        process_partition = partial(
            _run_step, step=step, schema=self._schema, listing=listing
        )
        return combined.mapPartitions(process_partition, preservesPartitioning=True)

    def _keep_outputs(self, count: int) -> None:
        while len(self._outputs) > count:
            self._outputs.pop(0).unpersist()


class ShuffledRelay:
    """Runs the same steps as `Relay` in one lazy query, for blocks that send few local messages."""

    def __init__(self, sides: Mapping[str, Blocks], schema: str) -> None:
        self._sides, self._schema = sides, schema

    def pass_on(self, side: str, messages: DataFrame, step: Step) -> DataFrame:
        return self.results(side, messages, step, self._schema)

    def results(
        self, side: str, messages: DataFrame, step: Step, schema: str
    ) -> DataFrame:
        return self._sides[side].deliver(messages, step, schema)

    def forget(self) -> None:
        """Do nothing, since materializing the query already cleans up its shuffle files."""

    close = forget


def _run_step(
    keyed: Iterable[tuple], step: Step, schema: pa.Schema, listing: Callable
) -> Iterator:
    blocks = {}
    messages_by_address = defaultdict(list)
    for address, payload in keyed:
        if isinstance(payload, bytes):
            blocks[address] = payload
        else:
            messages_by_address[address].append(dict(zip(schema.names, payload)))
    for address, packed in blocks.items():
        block = pa.array([address], pa.int32())
        block_table = pa.table(
            {"block": block, "packed": [decompress(packed).to_pybytes()]}
        )
        messages = pa.Table.from_pylist(messages_by_address.pop(address, []), schema)
        yield from (
            (address, record) for record in listing(step(block_table, messages))
        )


def _iter_tuples(rows: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in rows.columns))


def _serialize_pages(rows: pa.Table) -> Iterator[bytes]:
    for batch in rows.to_batches(_ROWS_PER_PAGE):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield sink.getvalue().to_pybytes()


def _deserialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch["page"]:
            yield from pa.ipc.open_stream(page.as_py())
