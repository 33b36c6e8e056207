"""Formatting of conversations for fine-tuning, with a per-token loss mask.

The chat template is `[SYS]...[/SYS][INST]...[/INST]<s>...</s>` for the system, user and assistant
roles. Any other role is rendered as `[ROLE]name[TEXT]...[/TEXT]`. Each marker is a single special
token. Text is escaped so that it cannot inject a marker or any other special token of the
tokenizer: a literal `</s>` becomes `<\\/s>`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.llm import budgets
from reelmine.llm.kernels.chat import (
    CONTROL_STRINGS,
    DIGEST_SCHEMA,
    digest_parts,
    format_parts,
)
from reelmine.llm.text import sanitize_text
from reelmine.llm.tokenization import broadcast_tokenizer
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import with_group_row_number
from reelmine.plans.staging import materialize_counted

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closing: bool = False,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Render `conv_id, turn, role, text` rows, tokenize each conversation once and add a loss mask.

    The mask is true for tokens that overlap the text of a turn whose role is in `trained_roles`.
    With `train_on_closing`, it is also true for that turn's closing marker.

    Returns `conv_id`, `part`, `text`, `token_ids`, `loss_mask` and `is_whole`, with one row per
    conversation. A conversation with more than `budgets.PART_TURNS` turns is split into parts,
    numbered from 0, that concatenate to exactly the unsplit result.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text; duplicate rows are kept. Rows with a null id form one conversation. Other
    columns are ignored. Each turn must fit in one worker's memory. Empty input returns no rows.
    """
    spark = turns.sparkSession
    max_turns = budgets.PART_TURNS.get(spark)
    kernel = partial(
        format_parts,
        model=broadcast_tokenizer(spark, tokenizer_path, CONTROL_STRINGS),
        roles=tuple(trained_roles),
        with_closing=train_on_closing,
    )

    def format_turns(df: DataFrame, part_expr: str, is_whole: bool) -> DataFrame:
        return (
            df.groupBy(
                F.expr("key.conv_id AS conv_id"), F.expr(f"int({part_expr}) AS part")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias(
                    "turns"
                )
            )
            .mapInArrow(
                kernel,
                "conv_id bigint, part int, text string, token_ids array<int>,"
                "loss_mask array<boolean>",
            )
            .withColumn("is_whole", F.lit(is_whole))
        )

    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        F.expr("struct(bigint(conv_id) AS conv_id) AS key"),
        F.expr("turn IS NULL AS is_unnumbered"),
        F.col("turn").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    long_keys, long_count = materialize_counted(
        turns.groupBy("key").count().where(f"count > {max_turns}")
    )
    if not long_count:
        return format_turns(turns, "0", is_whole=True)
    unsplit = format_turns(
        skew_safe_join(turns, long_keys, "key", "left_anti"), "0", is_whole=True
    )
    long_turns = with_group_row_number(
        skew_safe_join(turns, long_keys, "key", "left_semi"),
        ["key"],
        _TURN_SORT_COLUMNS,
        "place",
    )
    return unsplit.union(
        format_turns(long_turns, f"(place - 1) DIV {max_turns}", is_whole=False)
    )


def audit_conversations(
    parts: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Audit the output of `format_conversations`, returning one row per conversation.

    `n_turns` and `turns_sha256` (over each turn's role, newline, text and newline) are computed by
    parsing the formatted text. `loss_chars` and `loss_sha256` are computed by decoding the tokens
    selected by the loss mask. `formatted_chars` and `n_tokens` give the conversation's size.
    """
    tokenizer = broadcast_tokenizer(parts.sparkSession, tokenizer_path, CONTROL_STRINGS)
    # Hashing is sequential, so all parts of a split conversation stream through one task in order.
    split_parts = parts.where("NOT is_whole").repartition("conv_id")
    ordered = parts.where("is_whole").union(
        split_parts.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(
        partial(digest_parts, model=tokenizer), from_arrow_schema(DIGEST_SCHEMA)
    )
