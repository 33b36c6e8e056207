"""Text encoding with a `tokenizers` model, including the character offsets of every token.

A byte-level BPE never merges a non-whitespace character with a following space. Texts can
therefore be split into segments there, and only segments missing from the worker's cache need to
be tokenized. This gives the same ids as encoding the whole text, in a fraction of the time.
"""

from itertools import chain
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from reelmine.kernels.arrays import expand_ranges
from reelmine.kernels.hashing import MULTIPLIERS, mix
from reelmine.llm.kernels.chunks import (
    to_binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
)

# Per-worker cache limits: number of segments, number of token ids, and bytes per segment key.
_KNOWN_CUTS = 1 << 22
_KNOWN_IDS = 1 << 24
_KEY_BYTES = 24
# Key padding for each segment length. The byte 0xFF never occurs in UTF-8.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Maximum number of segments concatenated into one tokenizer call.
_SEGMENTS_PER_JOIN = 128


class Tokens(NamedTuple):
    """The concatenated token ids of several texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Sorted code point ranges, indexed across all texts of a chunk."""

    starts: np.ndarray
    ends: np.ndarray

    def overlapping(self, others: "Spans") -> "Spans":
        """Return the half-open index range of the spans that overlap each span in `others`."""
        start_idx = np.searchsorted(self.ends, others.starts, "right")
        end_idx = np.searchsorted(self.starts, others.ends, "left")
        return Spans(
            start_idx, np.where(others.starts < others.ends, end_idx, start_idx)
        )


class _SegmentCache:
    """A fixed-size cache. Each slot stores a segment's exact bytes and a pointer into `ids`.

    A pointer packs the offset of the first id in its upper 32 bits and the id count in the lower.
    """

    def __init__(self, capacity: int):
        self.ids, self.used = np.empty(capacity, "<u4"), 0
        self._slots = np.zeros((_KNOWN_CUTS, 4), np.uint64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pointer for each segment, or 0 on a cache miss."""
        keys, slots = self._address(data, offsets)
        entries = self._slots.take(slots, axis=0)
        is_hit = np.diff(offsets) <= _KEY_BYTES
        for lane in range(3):
            is_hit &= entries[:, lane] == keys[:, lane]
        return (entries[:, 3] * is_hit).view(np.int64)

    def add(self, data: np.ndarray, offsets: np.ndarray, tokens: Tokens) -> np.ndarray:
        """Cache the segments' tokens, evicting colliding entries, and return their pointers."""
        pointers = (self.used + tokens.bounds[:-1]) << 32 | np.diff(tokens.bounds)
        self.ids[self.used :][: len(tokens.ids)] = tokens.ids
        self.used += len(tokens.ids)
        (keys, slots), fits = (
            self._address(data, offsets),
            np.diff(offsets) <= _KEY_BYTES,
        )
        self._slots[slots[fits]] = np.column_stack([keys, pointers.view(np.uint64)])[
            fits
        ]
        return pointers

    @staticmethod
    def _address(
        data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 3)
        keys |= _KEY_PADDING.take(np.diff(offsets), axis=0, mode="clip")
        hashes = mix(
            keys[:, 0] + keys[:, 1] * MULTIPLIERS[0] + keys[:, 2] * MULTIPLIERS[1]
        )
        return keys, hashes.view(np.int64) & (_KNOWN_CUTS - 1)


class Encoder:
    """Encodes texts with a broadcast model. Each worker keeps its cache on its own model copy."""

    def __init__(self, model: SimpleNamespace):
        if not hasattr(model, "tokenizer"):
            model.tokenizer, model.known = Tokenizer.from_str(model.definition), None
        self.tokenizer: Tokenizer = model.tokenizer
        self._model = model
        self._token_bytes: np.ndarray | None = model.token_bytes

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids of each text, without adding special tokens."""
        if self._token_bytes is None:
            return _encodings_to_tokens(self._encodings(texts.to_pylist()))
        data, text_offsets = get_bytes_and_offsets(texts)
        segment_offsets = _find_segment_offsets(data, text_offsets)
        cache = self._model.known
        if cache is None or cache.used + len(data) > len(cache.ids):
            cache = self._model.known = _SegmentCache(max(_KNOWN_IDS, len(data)))
        pointers = cache.find(data, segment_offsets)
        misses = np.flatnonzero(pointers == 0)
        segments = (
            to_binary_column(data, segment_offsets).take(misses).dictionary_encode()
        )
        distinct = get_bytes_and_offsets(segments.dictionary)
        pointers[misses] = cache.add(*distinct, self._encode_cuts(*distinct))[
            segments.indices
        ]
        counts = pointers & 0xFFFFFFFF
        ids = cache.ids.take(expand_ranges(pointers >> 32, counts)[1])
        return Tokens(
            ids,
            lengths_to_offsets(counts)[np.searchsorted(segment_offsets, text_offsets)],
        )

    def encode_with_offsets(self, texts: pa.Array) -> tuple[Tokens, Spans]:
        """Return token ids and spans. A token covering part of a character spans all of it."""
        if self._token_bytes is None:
            encodings = self._encodings(texts.to_pylist())
            tokens = _encodings_to_tokens(encodings)
            offsets = np.array(
                [span for enc in encodings for span in enc.offsets], np.int64
            )
            shifts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())[
                offsets_to_segment_ids(tokens.bounds)
            ]
            return tokens, Spans(*(offsets.reshape(-1, 2).T + shifts))
        tokens = self.encode(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[tokens.ids])
        char_counts = np.cumsum(get_bytes_and_offsets(texts)[0] & 0xC0 != 0x80)
        return tokens, Spans(
            char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]
        )

    def _encode_cuts(self, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Encode segments, concatenating neighbors whose boundary is a safe split point."""
        is_text_start = ~np.isin(
            offsets, _find_segment_offsets(data, offsets[:0]), kind="table"
        )
        is_text_start[::_SEGMENTS_PER_JOIN] = True
        texts = (
            to_binary_column(data, offsets[is_text_start]).view(pa.string()).to_pylist()
        )
        ids = _encodings_to_tokens(self._encodings(texts)).ids
        return Tokens(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encodings(self, texts: list[str]) -> list[Encoding]:
        """Encode one text at a time, since batch encoding starts threads on other tasks' cores."""
        return [self.tokenizer.encode(text, add_special_tokens=False) for text in texts]


def _encodings_to_tokens(encodings: list[Encoding]) -> Tokens:
    ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
    return Tokens(ids, lengths_to_offsets([len(enc) for enc in encodings]))


def _find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split points: text boundaries and spaces after a known non-whitespace character."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_non_whitespace = np.where(
        prev1 < 0x80,
        prev1 > ord(" "),
        (prev2 > 0xC2) | (prev3 == 0xE0) | (prev3 > 0xE3),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[is_non_whitespace]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
