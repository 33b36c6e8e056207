"""Text statistics used by the quality filtering rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmine.llm.kernels.chunks import (
    to_binary_column,
    offsets_to_segment_ids,
    is_group_start,
    iter_text_chunks,
)
from reelmine.llm.kernels.words import HashSegments, Words, mix, window_hashes

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 5


def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with word, character, symbol, line and repetition counts."""
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for docs in iter_text_chunks(batches):
        words = Words.of(docs["text"])
        segments = words.runs(words.text_bounds)
        word_bytes = np.diff(
            np.append(0, np.cumsum(words.ends - words.starts))[segments.bounds]
        )
        continuation_bytes = _count_per_segment(
            words.data & 0xC0 == 0x80, words.text_bounds
        )
        counts = {
            "n_words": np.diff(segments.bounds),
            "word_chars": word_bytes - continuation_bytes,
            "n_symbols": _count_per_segment(
                is_symbol.take(words.data), words.text_bounds
            ),
            **_line_counts(words),
            "n_repeat_words": _count_per_segment(
                _in_repeated_window(segments), segments.bounds
            ),
        }
        passthrough = docs.drop_columns("text")
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | counts
        )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_offsets = words.line_bounds()
    first_lines = np.searchsorted(line_offsets, words.text_bounds)
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_codes = (
        to_binary_column(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            offsets_to_segment_ids(first_lines) << 32 | line_codes, return_index=True
        )[1]
    ] = False
    return {
        "n_lines": _count_per_segment(has_word, first_lines),
        "n_dup_lines": _count_per_segment(is_duplicate, first_lines),
    }


def _in_repeated_window(words: HashSegments) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    text_ids = offsets_to_segment_ids(words.bounds)
    hashes = window_hashes(words.hashes, _REPEAT_WIDTH)
    window_starts = np.flatnonzero(
        text_ids[: len(hashes)] == text_ids[_REPEAT_WIDTH - 1 :]
    )
    hashes = hashes[window_starts] + mix(text_ids[window_starts].view(np.uint64))
    order = np.argsort(hashes)
    is_first = is_group_start(hashes[order], text_ids[window_starts[order]])
    repeated_starts = window_starts[order[~(is_first & np.append(is_first[1:], True))]]
    is_covered = np.zeros(len(text_ids), bool)
    for shift in range(_REPEAT_WIDTH):
        is_covered[repeated_starts + shift] = True
    return is_covered
