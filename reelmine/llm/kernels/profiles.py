"""Language identification by comparing a text's character n-gram ranks with language profiles.

An n-gram is one to three characters of a lowercased word padded with a space on each side. It is
packed into an integer at 18 bits per character, enough for any letter, so the integers sort in the
same order as the strings. A word is a run of letters and the combining marks that follow them.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmine.llm.kernels.chunks import (
    CHUNK_BYTES,
    segment_sums,
    is_group_start,
    slice_by_text_size,
)

UNDETERMINED = "und"

_BITS, _SPACE = 18, ord(" ")
_CHARACTER = (1 << _BITS) - 1
_GRAM = (1 << 3 * _BITS) - 1
# The nine bits above a packed n-gram store the index of its text within the chunk.
_CHUNK_TEXTS = 512


class LanguageProfiles(NamedTuple):
    """Per-language ranks of the sorted `grams`. N-grams missing from a profile have rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the partial `count` per `lang` and `gram` for each chunk."""
    letters = _letter_table()
    max_bytes = 4 * CHUNK_BYTES
    for batch in batches:
        for rows in slice_by_text_size(
            batch["text"], max_bytes, least=max_bytes // _CHUNK_TEXTS
        ):
            languages = batch["lang"][rows].dictionary_encode()
            keys, counts = _count_ngrams(
                batch["text"][rows], languages.indices.to_numpy(), letters
            )
            names = languages.dictionary.take(keys >> 3 * _BITS)
            yield pa.record_batch(
                {"lang": names, "gram": keys & _GRAM, "count": counts}
            )


def predict_languages(
    columns: Iterator[pa.Array], profiles: LanguageProfiles, doc_profile_size: int
) -> Iterator[pa.StructArray]:
    """Yield each text's nearest language as `lang_pred` and its similarity as `score`."""
    letters = _letter_table()
    names = pa.array([UNDETERMINED, *profiles.languages], pa.string())
    for texts in columns:
        nearest = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for rows in slice_by_text_size(texts, least=CHUNK_BYTES // _CHUNK_TEXTS):
            doc_profiles = _top_ngrams(texts[rows], doc_profile_size, letters)
            nearest[rows], scores[rows] = _find_nearest_language(
                *doc_profiles, profiles
            )
        yield pa.StructArray.from_arrays(
            [names.take(nearest), scores], ["lang_pred", "score"]
        )


def _letter_table() -> np.ndarray:
    """Build a lookup that lowercases letters, negates combining marks and maps others to space."""

    def normalize_char(character: str) -> int:
        if character.isalpha():
            return ord(character.lower()[0])
        return -ord(character) if unicodedata.category(character)[0] == "M" else _SPACE

    return np.array(list(map(normalize_char, map(chr, range(_CHARACTER + 1)))))


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (group id, n-gram) keys and their counts.

    Only trigrams are sorted; shorter n-grams are derived from their prefixes.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer(f"{''.join(padded)}  ".encode("utf-32-le"), np.int32)
    codes = letters.take(codes, mode="clip")
    marks = np.flatnonzero(codes < 0)
    bases = np.maximum.accumulate(np.where(codes[marks - 1] < 0, 0, marks - 1))
    codes[marks] = np.where(codes[bases] == _SPACE, _SPACE, -codes[marks])
    keys = np.repeat(group_ids.astype(np.int64), [len(text) for text in padded])
    for next_codes in (codes[:-2], codes[1:-1], codes[2:]):
        keys <<= _BITS
        keys |= next_codes
    keys.sort()
    offsets, results = np.arange(len(keys) + 1), []
    for dropped_bits in (0, _BITS, 2 * _BITS):
        keys = keys >> dropped_bits << dropped_bits
        group_starts = np.flatnonzero(is_group_start(keys))
        keys = keys[group_starts]
        offsets = np.append(offsets[group_starts], offsets[-1])
        first = (keys >> 2 * _BITS) & _CHARACTER
        second = (keys >> _BITS) & _CHARACTER
        in_word = (second > _SPACE) | (first > _SPACE) & (dropped_bits > 0)
        results.append((keys[in_word], np.diff(offsets)[in_word]))
    return tuple(map(np.concatenate, zip(*results)))


def _top_ngrams(
    texts: pa.Array, size: int, letters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's `size` most frequent n-grams, their ranks, and the per-text offsets."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)), letters)
    order = np.argsort(keys, kind="stable")
    text_idx = keys[order] >> 3 * _BITS
    keys = keys[order[np.argsort((text_idx << 40) - counts[order], kind="stable")]]
    ranks = (
        np.arange(len(keys))
        - np.searchsorted(text_idx, np.arange(len(texts)))[text_idx]
    )
    top = ranks < size
    return (
        keys[top] & _GRAM,
        ranks[top],
        np.searchsorted(text_idx[top], np.arange(len(texts) + 1)),
    )


def _find_nearest_language(
    grams: np.ndarray,
    ranks: np.ndarray,
    offsets: np.ndarray,
    profiles: LanguageProfiles,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based index and similarity of the nearest language by out-of-place distance."""
    max_distances = np.diff(offsets) * profiles.size
    if not profiles.languages:
        return np.zeros_like(max_distances), np.zeros(len(max_distances))
    gram_idx = np.minimum(
        np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1
    )
    is_known = profiles.grams[gram_idx] == grams
    distances = []
    for language_ranks in profiles.ranks:
        profile_ranks = language_ranks[gram_idx]
        is_ranked = is_known & (profile_ranks < profiles.size)
        distances.append(
            segment_sums(
                np.where(is_ranked, abs(profile_ranks - ranks), profiles.size), offsets
            )
        )
    similarity = (max_distances - np.min(distances, axis=0)) / np.maximum(
        max_distances, 1
    )
    return np.where(max_distances > 0, np.argmin(distances, axis=0) + 1, 0), similarity
