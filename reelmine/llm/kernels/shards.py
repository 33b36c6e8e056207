"""Split a partition's documents into shards that are indexed or counted one at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from reelmine.llm.kernels.chunks import slice_by_weight

# Number of shard ids reserved for each task.
SHARDS_PER_TASK = 1 << 32


class ShardSize(NamedTuple):
    """Size limits for a shard. A shard with a single oversized text may exceed the byte limit."""

    text_bytes: int
    documents: int

    def cut(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Split batches into consecutive shards, with ids unique across the stage's tasks."""
        return enumerate(
            self._shards(batches), TaskContext.get().partitionId() * SHARDS_PER_TASK
        )

    def _shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, weights = [], np.zeros(0, np.int64)
        min_weight = -(-self.text_bytes // self.documents)
        for batch in filter(len, batches):
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            rows = pa.Table.from_batches([*pending, batch])
            weights = np.append(weights, np.maximum(sizes, min_weight))
            *full_shards, remainder = slice_by_weight(weights, self.text_bytes)
            for shard in full_shards:
                yield pa.concat_batches(rows[shard].to_batches())
            pending = rows[remainder].to_batches()
            weights = weights[remainder]
        if pending:
            yield pa.concat_batches(pending)


def dictionary_encode(words: Iterable[pa.Array]) -> tuple[pa.StringArray, np.ndarray]:
    """Return the distinct words across all arrays and each input word's dictionary index."""
    chunks = pa.chunked_array(words, pa.string()).dictionary_encode().chunks
    if not chunks:
        return pa.array([], pa.string()), np.zeros(0, np.int32)
    return chunks[-1].dictionary, np.concatenate([chunk.indices for chunk in chunks])


def build_record_batch(
    schema: pa.Schema, **columns: pa.Array | np.ndarray | int
) -> pa.RecordBatch:
    """Build a batch, filling omitted columns with nulls and repeating int scalars in every row."""
    num_rows = max(
        len(values) for values in columns.values() if not isinstance(values, int)
    )

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        if values is None or isinstance(values, int):
            return pa.repeat(pa.scalar(values, field.type), num_rows)
        return pa.array(values, field.type)

    return pa.record_batch(list(map(build_column, schema)), schema)
