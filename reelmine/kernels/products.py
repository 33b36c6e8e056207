"""Aggregation of one tile of a sparse matrix product."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrays import expand_ranges, flatten, list_lengths, batch_by_cost
from reelmine.kernels.parcels import Columns, Matches

# Takes results sorted by (left_id, right_id) and returns a boolean mask of the pairs to keep.
PairFilter = Callable[[Columns], np.ndarray]

_SIDES = ("left_", "right_")
# Log2 of the matches aggregated per batch; small enough for working arrays to fit in the CPU cache.
_BATCH_BITS = 16
_CODE_BITS = 62 - _BATCH_BITS
# Entries routed to tiles per batch; large enough for the parcels to compress well.
_ROUTED = 1 << 21


@dataclass(frozen=True)
class TileProduct:
    """Specification of the per-pair aggregates; see `reelmine.plans.products.pair_sums`."""

    sums: Mapping[str, Sequence[str]]
    carry: Sequence[str]
    max_growth: float | None
    prune: PairFilter | None
    ranges: Sequence[str] = ()

    @property
    def copied(self) -> list[str]:
        """The terms passed through to the result unchanged."""
        return ["left_id", "right_id", *self.carry]

    @property
    def entry_columns(self) -> list[str]:
        """The columns required per entry, with the sort keys first if entries are ordered."""
        terms = ["left_size"] * (self.max_growth is not None) + self._terms
        return list(
            {term.partition("_")[2]: None for term in terms if term.startswith(_SIDES)}
        )

    @property
    def group_columns(self) -> list[str]:
        """The columns required once per group."""
        return list({term: None for term in self._terms if not term.startswith(_SIDES)})

    @property
    def _terms(self) -> list[str]:
        return self.copied + [
            term for terms in (*self.sums.values(), self.ranges) for term in terms
        ]

    def unpruned(self) -> "TileProduct":
        """Return a copy with pruning disabled, for tiles that produce partial sums."""
        return replace(self, prune=None)

    def reduce_tile(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Join this tile's entries with the right entries in the same row and aggregate by pair."""
        if batches := list(batches):
            cells = pa.Table.from_batches(batches)
            is_left = flatten(cells["tile"]) == cells["own_tile"][0].as_py()
            yield from self._results(self._matches(cells, is_left))

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each cell's matches into parcels, partitioned by the left entry's `tile`.

        A left entry flagged `is_guest` has no tile and is matched on each right entry's `host`.
        """
        for cells in _rebatch_cells(batches):
            tiles = flatten(cells["tile"])
            yield from self._matches(cells, tiles >= 0).parcels(tiles[tiles >= 0])
            if "host" in cells.column_names:
                host_tiles = flatten(cells["host"])[flatten(cells["is_right"])]
                transposed = self._matches(cells, flatten(cells["is_guest"])).turned()
                yield from transposed.parcels(host_tiles, turned=True)

    def reduce_parcels(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate all parcels that `route` sent to one tile."""
        if batches := list(batches):
            parcels = pa.Table.from_batches(batches)
            for turned in parcels["turned"].unique().to_pylist():
                group = parcels.filter(parcels["turned"].to_numpy() == turned)
                yield from self._results(Matches.from_parcels(group), turned)

    def _matches(self, cells: pa.Table, is_left: np.ndarray) -> Matches:
        """Match the selected left entries (the owners) with the right entries in the same cell."""
        rows = np.repeat(np.arange(len(cells)), list_lengths(cells["id"]))
        is_right = flatten(cells["is_right"])
        left = {
            name: cells[name].to_numpy()[rows[is_left]] for name in self.group_columns
        }
        right = {}
        for name in self.entry_columns:
            values = flatten(cells[name])
            left[f"left_{name}"], right[f"right_{name}"] = (
                values[is_left],
                values[is_right],
            )
        return Matches(
            left, right, *self._partner_ranges(cells, rows, is_left, is_right)
        )

    def _results(
        self, matches: Matches, turned: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate matches in batches of owner ids, which are the right ids if `turned`."""
        owners, partners, starts, stops = matches
        owner_side, partner_side = reversed(_SIDES) if turned else _SIDES
        owner_codes = np.unique(owners[f"{owner_side}id"], return_inverse=True)[1]
        partner_codes = _ordered_codes(partners[f"{partner_side}id"])
        # In both orientations, the left id occupies the high bits of the pair key.
        owner_shift, partner_shift = (0, _BATCH_BITS) if turned else (_CODE_BITS, 0)
        partner_codes <<= partner_shift

        for entries in _batch_by_id(owner_codes, stops - starts):
            entry_idx, partner_idx = expand_ranges(
                starts[entries], stops[entries] - starts[entries]
            )
            owner_keys = (owner_codes[entries] - owner_codes[entries[0]]) << owner_shift
            pair_keys = owner_keys[entry_idx] + partner_codes[partner_idx]
            yield pa.record_batch(
                self._reduce(
                    pair_keys, [(owners, entries[entry_idx]), (partners, partner_idx)]
                )
            )

    def _partner_ranges(
        self,
        cells: pa.Table,
        rows: np.ndarray,
        is_left: np.ndarray,
        is_right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of the right entries matching each left entry."""
        left_rows = rows[is_left]
        right_rows = rows[is_right]
        if self.max_growth is None:
            return right_rows.searchsorted(left_rows), right_rows.searchsorted(
                left_rows + 1
            )
        sizes = flatten(cells["size"])
        stride = sizes.max() + 1
        max_sizes = np.minimum(
            sizes[is_left] * self.max_growth * (1 + 1e-12), stride - 1
        )
        max_keys = left_rows * stride + max_sizes.astype(np.int64)
        stops = np.searchsorted(
            right_rows * stride + sizes[is_right], max_keys, "right"
        )
        return np.cumsum(is_right)[is_left], stops

    def _reduce(
        self, pair_keys: np.ndarray, sides: list[tuple[Columns, np.ndarray]]
    ) -> Columns:
        """Aggregate matches by pair key; each side is its columns and an entry index per match."""
        unique_keys, match_to_pair = np.unique(pair_keys, return_inverse=True)
        pair_to_match = np.empty(len(unique_keys), np.int64)
        pair_to_match[match_to_pair] = np.arange(len(pair_keys))
        sources = {
            name: (values, idx) for side, idx in sides for name, values in side.items()
        }

        pairs = {}
        for name in self.copied:
            values, idx = sources[name]
            pairs[name] = values[idx[pair_to_match]]
        factors = {term for terms in self.sums.values() for term in terms}
        matched = {
            name: values[idx]
            for name, (values, idx) in sources.items()
            if name in factors
        }
        for name, terms in self.sums.items():
            weights = math.prod(matched[term] for term in terms) if terms else None
            totals = np.bincount(match_to_pair, weights)
            pairs[name] = totals.astype(np.float64 if terms else np.int64, copy=False)

        keep_mask = pairs["left_id"] != pairs["right_id"]
        keep_mask = keep_mask & self.prune(pairs) if self.prune else keep_mask
        match_idx = np.flatnonzero(keep_mask[match_to_pair]) if self.ranges else None
        for term in self.ranges:
            values, idx = sources[term]
            for agg, ufunc, initial in (
                ("min", np.fmin, np.inf),
                ("max", np.fmax, -np.inf),
            ):
                pairs[f"{agg}_{term}"] = np.full(len(unique_keys), initial)
                ufunc.at(
                    pairs[f"{agg}_{term}"],
                    match_to_pair[match_idx],
                    values[idx[match_idx]],
                )
        pair_idx = np.flatnonzero(keep_mask)
        return {name: values[pair_idx] for name, values in pairs.items()}


def _rebatch_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup cells into tables of about `_ROUTED` entries."""
    buffer, entry_count = [], 0
    for batch in batches:
        lengths = batch["id"].value_lengths().to_numpy()
        for row_slice in batch_by_cost(lengths, _ROUTED):
            buffer.append(batch[row_slice])
            entry_count += int(lengths[row_slice].sum())
            if entry_count >= _ROUTED:
                yield pa.Table.from_batches(buffer)
                buffer, entry_count = [], 0
    if entry_count:
        yield pa.Table.from_batches(buffer)


def _ordered_codes(ids: np.ndarray) -> np.ndarray:
    """Encode ids in at most `_CODE_BITS` bits, preserving order and avoiding a sort if possible."""
    if len(ids) and int(ids.max()) - int(ids.min()) < 1 << _CODE_BITS:
        return ids - ids.min()
    return np.unique(ids, return_inverse=True)[1]


def _batch_by_id(codes: np.ndarray, match_counts: np.ndarray) -> list[np.ndarray]:
    """Group the left entries into batches of similar cost, keeping each id in a single batch."""
    costs = np.bincount(codes, match_counts + 1).astype(np.int64)
    code_to_batch = (np.cumsum(costs) - costs) >> _BATCH_BITS
    order = np.argsort(codes, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(code_to_batch[codes[order]])) + 1)
