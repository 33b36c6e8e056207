"""Vectorized tokenization of text chunks into words, lines and shingles, as hash arrays.

Words are delimited by ASCII whitespace and lines by line feeds. A term is a sequence of ASCII
letters, digits and non-ASCII characters.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.arrays import expand_ranges
from reelmine.kernels.hashing import GOLDEN_GAMMA, MULTIPLIERS, mix
from reelmine.llm.kernels.chunks import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class HashSegments(NamedTuple):
    """Contiguous segments of 64-bit hashes, with one segment per text or line."""

    hashes: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words stored as byte ranges into `data`, a buffer of newline-terminated texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        """Tokenize texts into words. Null texts have none; `lower_case` affects only ASCII."""
        return cls._runs_of(
            pc.ascii_lower(texts) if lower_case else texts, _is_word_byte
        )

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into terms, lowercasing ASCII letters. Null texts have no terms."""
        return cls._runs_of(pc.ascii_lower(texts), _IS_TERM_BYTE.take)

    @classmethod
    def _runs_of(
        cls, texts: pa.Array, is_token_byte: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, text_offsets = get_bytes_and_offsets(terminated)
        in_word = np.zeros(len(data) + 1, bool)
        in_word[1:] = is_token_byte(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(data, text_offsets, boundaries[::2].copy(), boundaries[1::2].copy())

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_bounds))

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words selected by `mask`."""
        return self._replace(starts=self.starts[mask], ends=self.ends[mask])

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, buffers
        )
        return separators_and_words.take(np.arange(1, len(offsets), 2))

    def line_bounds(self) -> np.ndarray:
        """Return each line's start offset in `data`, followed by the last line's end offset."""
        return np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)

    def runs(self, byte_offsets: np.ndarray) -> HashSegments:
        """Group the word hashes by text or line, given the segments' byte offsets in `data`."""
        return HashSegments(self.hashes(), np.searchsorted(self.starts, byte_offsets))

    def hashes(self) -> np.ndarray:
        """Hash every word eight bytes at a time."""
        padded = np.append(self.data, np.zeros(7, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & _LOW_BYTES.take(lengths, mode="clip"))
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = uint64_view[self.starts[long_words][word_idx] + 8 * block_idx]
        blocks &= _LOW_BYTES.take(
            lengths[long_words][word_idx] - 8 * block_idx, mode="clip"
        )
        hashes[long_words] += segment_sums(
            mix(mix(blocks) + block_idx.view(np.uint64)),
            lengths_to_offsets(extra_blocks),
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes, ignoring segment boundaries."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= MULTIPLIERS[0]
        windows += hashes[shift : shift + num_windows]
    return mix(windows)


def shingles(texts: pa.Array, width: int) -> HashSegments:
    """Hash each text's shingles of `width` lowercased words.

    A shorter text with at least one word is padded to a single shingle.
    """
    words = Words.of(texts, lower_case=True)
    hashes, offsets = words.runs(words.text_bounds)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    _, window_starts = expand_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    return HashSegments(
        window_hashes(hashes, width)[window_starts], lengths_to_offsets(counts)
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
