"""MinHash signatures over rows sorted by set id."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import from_matrix, run_starts


def sign_runs(
    batches: Iterable[pa.RecordBatch],
    hashes: Sequence[tuple[int, int, int]],
    buckets: int | None,
) -> Iterator[pa.RecordBatch]:
    """Compute a MinHash `signature` per run of `set_id`, using `(factor, offset, prime)` hashes.

    The first and last runs of a batch may span batch boundaries, so they are marked `partial`.
    """
    for batch in batches:
        set_ids, members = batch["set_id"].to_numpy(), batch["member"].to_numpy()
        starts = run_starts(set_ids)
        residues = {
            prime: members % prime for prime in {prime for _, _, prime in hashes}
        }
        min_hashes = []
        for factor, offset, prime in hashes:
            values = (factor % prime * residues[prime] + offset % prime) % prime
            min_hashes.append(
                np.minimum.reduceat(values % buckets if buckets else values, starts)
            )
        yield pa.record_batch(
            {
                "set_id": set_ids[starts],
                "signature": from_matrix(np.column_stack(min_hashes)),
                "partial": (starts == starts[0]) | (starts == starts[-1]),
            }
        )
