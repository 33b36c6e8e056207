"""Pack documents into training sequences, splitting only those longer than a sequence."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.llm.kernels.packing import cut_pieces, place_pieces
from reelmine.llm.text import sanitize_text
from reelmine.llm.tokenization import broadcast_tokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    pool_documents: int = 16_384,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack into sequences using best-fit decreasing.

    Only documents over `capacity` tokens are split, into a shorter first piece followed by full
    ones. Pieces are hash-partitioned into one pool per `pool_documents` documents, so each pool has
    the same length distribution regardless of input order. Each pool is sorted by descending length
    and streamed through bin packing, which keeps only the open sequences in memory.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (in the document), `length`,
    `token_ids` (little-endian uint32), `sequence_id` and `offset` (in the sequence). Null or empty
    text yields only the end token. All rows are packed, including duplicates and rows with a null
    id. Length ties are broken by id, so the output is deterministic. Other columns are ignored.
    Each text must fit in one worker's memory before it is split. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    n_pools = max(1, math.ceil(docs.count() / pool_documents))
    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"), sanitize_text("text").alias("text")
    )
    return (
        texts.mapInArrow(
            partial(cut_pieces, model=tokenizer, capacity=capacity, end_id=end_id),
            _PIECE_SCHEMA,
        )
        .withColumn("pool", hash_bucket(n_pools, "doc_id", "piece", "token_ids"))
        .repartitionById(n_pools, "pool")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "start", "token_ids")
        .mapInArrow(
            partial(place_pieces, capacity=capacity),
            f"{_PIECE_SCHEMA}, pool int, sequence bigint, offset bigint",
        )
        .withColumn("sequence", F.expr("shiftleft(bigint(pool), 32) + sequence"))
        .withColumnRenamed("sequence", "sequence_id")
        .drop("pool")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id, token_ids, doc_ids, lengths`."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids)))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "reduce(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
