"""Filters that prune the results of a sparse product within the task that computes them."""

import numpy as np

from reelmine.kernels.arrays import run_starts
from reelmine.kernels.parcels import Columns


def meets_minimum(pairs: Columns, name: str, minimum: float) -> np.ndarray:
    """Keep the pairs whose sum column `name` is at least `minimum`."""
    return pairs[name] >= minimum


def can_overlap(pairs: Columns, min_shared: int, ratio: tuple[int, int]) -> np.ndarray:
    """Keep the pairs whose overlap upper bound meets `min_shared` and the Jaccard `ratio`.

    The bound assumes that a pair shares as many uncounted frequent members as possible.
    """
    numerator, denominator = ratio
    max_uncounted = np.minimum(pairs["left_crowd_count"], pairs["right_crowd_count"])
    max_shared = pairs["shared"].astype(np.int64) + max_uncounted
    union_size = pairs["left_size"] + pairs["right_size"] - max_shared
    return (max_shared >= min_shared) & (
        max_shared * denominator >= union_size * numerator
    )


def most_similar(pairs: Columns, limit: int) -> np.ndarray:
    """Keep each left set's top `limit` matches by Jaccard similarity, including ties.

    A pair may also share uncounted members, up to the smaller of `left_listed` and `right_unseen`.
    It is kept if the resulting upper bound could place it in the top `limit`.
    """
    shared = pairs["shared"] + np.bitwise_count(
        pairs["left_giants"] & pairs["right_giants"]
    )
    max_shared = shared + np.minimum(
        pairs.get("left_listed", 0), pairs.get("right_unseen", 0)
    )
    total_size = pairs["left_size"] + pairs["right_size"]
    lower, upper = (
        overlap / (total_size - overlap) for overlap in (shared, max_shared)
    )
    return _can_reach_top_k(pairs["left_id"], lower, upper, limit)


def is_top_unlinked_candidate(pairs: Columns, limit: int) -> np.ndarray:
    """Keep the non-adjacent pairs that could rank in a left vertex's top `limit` with shared hubs.

    Two vertices are adjacent if their match count, `met`, exceeds their `shared` neighbor count.
    """
    is_unlinked = (pairs["met"] == pairs["shared"]) & (
        pairs["left_id"] != pairs["right_id"]
    )
    max_shared = pairs["shared"] + np.minimum(
        pairs["left_hub_count"], pairs["right_hub_count"]
    )
    scale = (pairs["left_degree"] + 1.0) * (pairs["right_degree"] + 1)
    lower, upper = (
        overlap**2 / scale for overlap in (pairs["shared"] * is_unlinked, max_shared)
    )
    return is_unlinked & _can_reach_top_k(pairs["left_id"], lower, upper, limit)


def _can_reach_top_k(
    ids: np.ndarray, lower: np.ndarray, upper: np.ndarray, limit: int
) -> np.ndarray:
    """Flag the pairs whose `upper` similarity bound reaches their id's top `limit` lower bounds."""
    starts = run_starts(ids)
    lengths = np.diff(starts, append=len(ids))
    # A single sort ranks every group, since the group index always dominates the scaled similarity.
    group_idx = np.repeat(np.arange(len(starts)), lengths)
    cutoffs = np.sort(group_idx - lower / 2)[starts + np.minimum(lengths, limit) - 1]
    return group_idx - upper / 2 <= np.repeat(cutoffs, lengths)
