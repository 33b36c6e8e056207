"""Frequent itemset mining and support counting on one chunk of baskets, with one bit per basket."""

import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa

_ITEMSET = pa.list_(pa.int64())


def find_local_frequent_itemsets(
    chunk: pa.Table, min_support: int, limit: int
) -> pa.Table:
    """Return the first `limit` itemsets found in at least `min_support` of the chunk's baskets."""
    itemsets = _iter_frequent_extensions(
        (), list(_build_item_bitsets(chunk).items()), min_support
    )
    return pa.table({"items": pa.array(islice(itemsets, limit), _ITEMSET)})


def count_local_supports(
    chunk: pa.Table, itemsets: Sequence[Sequence[int]]
) -> pa.Table:
    """Count the baskets in the chunk that contain each itemset."""
    item_bitsets = _build_item_bitsets(chunk)
    supports = [
        reduce(operator.and_, (item_bitsets.get(item, 0) for item in items)).bit_count()
        for items in itemsets
    ]
    return pa.table(
        {
            "items": pa.array(itemsets, _ITEMSET),
            "support": pa.array(supports, pa.int64()),
        }
    )


def _build_item_bitsets(chunk: pa.Table) -> dict[int, int]:
    """Map each item, in ascending order, to the bitset of its baskets."""
    baskets, bit_idx = np.unique(chunk["basket"].to_numpy(), return_inverse=True)
    items, item_idx = np.unique(chunk["item"].to_numpy(), return_inverse=True)
    packed = np.zeros((len(items), len(baskets) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        packed, (item_idx, bit_idx // 8), (1 << (bit_idx % 8)).astype(np.uint8)
    )
    return {
        item: int.from_bytes(bits, "little")
        for item, bits in zip(items.tolist(), packed)
    }


def _iter_frequent_extensions(
    prefix: tuple[int, ...], candidates: Iterable[tuple[int, int]], min_support: int
) -> Iterator[tuple[int, ...]]:
    """Yield the frequent extensions of `prefix` in depth-first order (Eclat; Zaki, 2000)."""
    frequent = [
        (item, bits) for item, bits in candidates if bits.bit_count() >= min_support
    ]
    for position, (item, bits) in enumerate(frequent, start=1):
        itemset = (*prefix, item)
        yield itemset
        extensions = (
            (next_item, bits & next_bits)
            for next_item, next_bits in frequent[position:]
        )
        yield from _iter_frequent_extensions(itemset, extensions, min_support)
