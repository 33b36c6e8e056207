"""Matched entries of a sparse product, and the compressed payloads (parcels) used to shuffle them.

An entry is replicated to every tile that owns one of its partners, so its serialized size
determines the shuffle size. A parcel holds one tile's entries from many groups in columnar format.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reelmine.kernels.arrays import expand_ranges, run_starts

Columns = dict[str, np.ndarray]

PARCEL_SCHEMA = pa.schema(
    {
        "tile": pa.int32(),
        "turned": pa.bool_(),
        "owners": pa.binary(),
        "partners": pa.binary(),
    }
)


class Matches(NamedTuple):
    """Range-encoded matches: owner `i` matches rows `starts[i]:stops[i]` of `partners`.

    Both `starts` and `stops` are sorted in ascending order.
    """

    owners: Columns
    partners: Columns
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def from_parcels(cls, parcels: pa.Table) -> "Matches":
        """Deserialize the output of `Matches.parcels`. Requires at least one row."""
        owners = unpack_columns(parcels["owners"])
        partners = unpack_columns(parcels["partners"])
        stops = np.cumsum(owners.pop("_fresh"), dtype=np.int64)
        starts = stops - owners.pop("_width")
        return cls(owners, partners, starts, stops)

    def of_owners(self, selection: np.ndarray) -> "Matches":
        """Return the matches for the selected owners."""
        owners = taken(self.owners, selection)
        return Matches(
            owners, self.partners, self.starts[selection], self.stops[selection]
        )

    def turned(self) -> "Matches":
        """Transpose the matches, swapping owners and partners."""
        indices = np.arange(len(next(iter(self.partners.values()))))
        starts, stops = (
            ends.searchsorted(indices, "right") for ends in (self.stops, self.starts)
        )
        return Matches(self.partners, self.owners, starts, stops)

    def parcels(
        self, tiles: np.ndarray, turned: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield one `PARCEL_SCHEMA` row for each of the owners' `tiles`, skipping negative ones.

        Each parcel contains only the partners that its owners match, without duplicates.
        """
        owner_indices = np.flatnonzero((tiles >= 0) & (self.stops > self.starts))
        owner_indices = owner_indices[np.argsort(tiles[owner_indices], kind="stable")]
        for indices in np.split(owner_indices, run_starts(tiles[owner_indices]))[1:]:
            owners, partners, starts, stops = self.of_owners(indices)
            new_partner_counts = np.minimum(stops - starts, np.diff(stops, prepend=0))
            _, partner_indices = expand_ranges(
                stops - new_partner_counts, new_partner_counts
            )
            owners |= {
                "_fresh": np.int32(new_partner_counts),
                "_width": np.int32(stops - starts),
            }
            payloads = [pack_columns(owners)], [
                pack_columns(taken(partners, partner_indices))
            ]
            yield pa.record_batch(
                [tiles[indices[:1]], [turned], *payloads], schema=PARCEL_SCHEMA
            )


def taken(columns: Columns, selection: np.ndarray) -> Columns:
    """Select the given rows from every column."""
    return {name: values[selection] for name, values in columns.items()}


def pack_columns(columns: Columns) -> bytes:
    """Serialize columns as zstd-compressed Parquet.

    Integers use byte stream split encoding, since their high bytes compress to almost nothing.
    """
    int_columns = [name for name, values in columns.items() if values.dtype.kind == "i"]
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=[name for name in columns if name not in int_columns],
        column_encoding=dict.fromkeys(int_columns, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack_columns(payloads: Sequence[pa.Scalar]) -> Columns:
    """Deserialize one or more `pack_columns` payloads and concatenate their rows."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in payloads
    )
    table = pa.concat_tables(file.read(use_threads=False) for file in files)
    return {name: table[name].to_numpy() for name in table.column_names}
