"""Load a tokenizer and broadcast it to the executors."""

import json
import os
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, special_tokens: Sequence[str] = ()
) -> Broadcast:
    """Load a `tokenizers` file on the driver and broadcast it for use by an `Encoder`.

    The path defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. Any `special_tokens` missing from
    the file are assigned the next available ids. Truncation and padding are disabled.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    definition = tokenizer.to_str()
    model = SimpleNamespace(
        definition=definition, token_bytes=_token_bytes(json.loads(definition))
    )
    return spark.sparkContext.broadcast(model)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None if tokens may not cover the text exactly."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_bpe = (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and definition["normalizer"] is None
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and not model["end_of_word_suffix"]
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
        )
    )
    if not is_plain_byte_bpe:
        return None
    # A byte-level vocabulary represents each byte as one character.
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {t["id"]: len(t["content"].encode()) for t in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )
