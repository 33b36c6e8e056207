"""Interval join between token spans and document sections."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelmine.llm.kernels.chunks import (
    lengths_to_offsets,
    to_list_column,
    offsets_to_segment_ids,
    is_group_start,
    iter_text_chunks,
)
from reelmine.llm.kernels.encoding import Encoder, Spans


def count_by_section(
    batches: Iterator[pa.RecordBatch], model: Broadcast, rule: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document once and count the tokens assigned to each of its `sections`."""
    encoder = Encoder(model.value)
    for docs in iter_text_chunks(batches):
        tokens, token_spans = encoder.encode_with_offsets(docs["text"])
        flat_sections = docs["sections"].flatten()
        offsets = lengths_to_offsets(docs["sections"].value_lengths().to_numpy())
        text_offsets = lengths_to_offsets(pc.utf8_length(docs["text"]).to_numpy())
        spans = _section_spans(
            flat_sections.field("length").to_numpy(), offsets, text_offsets
        )
        counts, crossing_idx = _assign_tokens_to_sections(token_spans, spans, rule)
        sections = pa.StructArray.from_arrays(
            [flat_sections.field("name"), spans.ends - spans.starts, counts],
            ["name", "length", "n_tokens"],
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_crossing": np.diff(np.searchsorted(crossing_idx, tokens.bounds)),
                "sections": to_list_column(sections, offsets),
            }
        )


def _section_spans(
    lengths: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray
) -> Spans:
    """Compute contiguous section spans for each document, clipped to the end of its text."""
    doc_idx = offsets_to_segment_ids(offsets)
    cum_lengths = lengths_to_offsets(lengths)
    starts = cum_lengths[:-1] - cum_lengths[offsets[doc_idx]] + text_offsets[doc_idx]
    text_ends = text_offsets[doc_idx + 1]
    return Spans(np.minimum(starts, text_ends), np.minimum(starts + lengths, text_ends))


def _assign_tokens_to_sections(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the indices of tokens that cross a section boundary.

    Only a section's first and last tokens can overlap another section, so only those
    (token, section) pairs are materialized; the tokens between them are just counted.
    """
    starts, ends = tokens.overlapping(sections)
    has_edge_token = np.stack([ends > starts, ends > starts + 1], axis=1)
    section_idx = np.nonzero(has_edge_token)[0]
    token_idx = np.stack([starts, ends - 1], axis=1)[has_edge_token]
    overlap = np.minimum(
        tokens.ends[token_idx], sections.ends[section_idx]
    ) - np.maximum(tokens.starts[token_idx], sections.starts[section_idx])
    sort_key = {"first": section_idx, "last": -section_idx, "most": -overlap}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    is_assigned = is_group_start(token_idx[order])
    excluded_counts = np.bincount(
        section_idx[order][~is_assigned], minlength=len(starts)
    )
    return ends - starts - excluded_counts, np.unique(token_idx[order][~is_assigned])
