"""Chat template rendering, tokenization and loss masking for conversations."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reelmine.kernels.arrays import expand_ranges
from reelmine.llm.kernels.chunks import (
    CHUNK_BYTES,
    slice_by_weight,
    lengths_to_offsets,
    to_list_column,
    segment_sums,
    is_group_start,
)
from reelmine.llm.kernels.encoding import Encoder, Spans

# Opening and closing turn markers per role. Custom role names go between two additional markers.
_TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_NAME = "[ROLE]"
_OTHER_MARKERS = ("[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (*sum(_TURN_MARKERS.values(), ()), _NAME, *_OTHER_MARKERS)

_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


class Template:
    """Renders and parses turns, escaping markers and other reserved strings in their content."""

    def __init__(self, reserved: Iterable[str] = ()) -> None:
        strings = sorted(
            {*CONTROL_STRINGS, *(token for token in reserved if len(token) > 1)}
        )
        self._lookalike = re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in strings
            )
        )

    @classmethod
    def of(cls, encoder: Encoder) -> "Template":
        """Create a template that also escapes the encoder's special tokens."""
        added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        return cls(token.content for token in added_tokens if token.special)

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each reserved string.

        Strings that are already escaped get another backslash, which keeps escaping reversible.
        """
        return self._lookalike.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped content and closing marker of one turn."""
        opening, closing = _TURN_MARKERS.get(role, _OTHER_MARKERS)
        role_header = "" if role in _TURN_MARKERS else _NAME + self.escape(role)
        return role_header + opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation."""
        role_by_marker = {opening: role for role, (opening, _) in _TURN_MARKERS.items()}
        segments = _CONTROL.split(formatted)
        for marker, content in zip(segments[1::2], segments[2::2]):
            if marker == _NAME:
                role_by_marker[_OTHER_MARKERS[0]] = self.unescape(content)
            elif marker in role_by_marker:
                yield role_by_marker[marker], self.unescape(content)

    def masked_texts(
        self, encoder: Encoder, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[str]:
        """Yield the training targets: each span where `mask` is true, decoded and unescaped."""
        for start, end in pairwise([*np.flatnonzero(is_group_start(mask)), len(mask)]):
            if mask[start]:
                span_ids = ids[start:end].tolist()
                yield self.unescape(
                    encoder.tokenizer.decode(span_ids, skip_special_tokens=False)
                )


def format_parts(
    batches: Iterator[pa.RecordBatch],
    model: Broadcast,
    roles: Iterable[str],
    with_closing: bool,
) -> Iterator[pa.RecordBatch]:
    """Render and tokenize each row's `turns`, with a loss mask selecting the turns of `roles`."""
    encoder = Encoder(model.value)
    render = Template.of(encoder).render
    for parts in _bounded_chunks(batches):
        turns = parts["turns"].flatten()
        turn_offsets = lengths_to_offsets(parts["turns"].value_lengths().to_numpy())
        rendered = list(
            map(render, turns.field("role").tolist(), turns.field("text").tolist())
        )
        texts = [
            "".join(map("".join, rendered[start:end]))
            for start, end in pairwise(turn_offsets)
        ]
        tokens, token_spans = encoder.encode_with_offsets(pa.array(texts, pa.string()))

        char_offsets = lengths_to_offsets(
            [len(segment) for turn in rendered for segment in turn]
        )
        is_target = np.isin(
            turns.field("role").to_numpy(zero_copy_only=False), list(roles)
        )
        char_ends = char_offsets[3::3] if with_closing else char_offsets[2::3]
        starts, ends = token_spans.overlapping(
            Spans(char_offsets[1::3][is_target], char_ends[is_target])
        )
        mask = np.zeros(len(tokens.ids), bool)
        mask[expand_ranges(starts, ends - starts)[1]] = True
        yield pa.record_batch(
            {
                "conv_id": parts["conv_id"],
                "part": parts["part"],
                "text": pa.array(texts, pa.string()),
                "token_ids": to_list_column(tokens.ids.view(np.int32), tokens.bounds),
                "loss_mask": to_list_column(mask, tokens.bounds),
            }
        )


def digest_parts(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute one `DIGEST_SCHEMA` row per conversation. Its parts must be contiguous and sorted."""
    encoder = Encoder(model.value)
    template = Template.of(encoder)
    parts = (part for batch in batches for part in batch.to_struct_array())
    digests = (
        {"conv_id": conv_id, **_digest(conv_parts, template, encoder)}
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"].as_py())
    )
    for rows in batched(digests, 1_000):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def _digest(
    parts: Iterable[pa.StructScalar], template: Template, encoder: Encoder
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    for part in parts:
        formatted = part["text"].as_py()
        ids = part["token_ids"].values.to_numpy()
        counts["formatted_chars"] += len(formatted)
        counts["n_tokens"] += len(ids)
        for role, text in template.parse(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        for text in template.masked_texts(encoder, ids, mask):
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _bounded_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turn_sizes = (
            pc.binary_length(batch["turns"].flatten().field("text")).to_numpy() + 16
        )
        row_sizes = segment_sums(
            turn_sizes, lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        )
        for rows in slice_by_weight(row_sizes, CHUNK_BYTES):
            yield batch[rows]
