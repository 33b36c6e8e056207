"""Text column expressions and helpers for joining results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import budgets
from reelmine.llm.kernels.shards import ShardSize
from reelmine.plans.joins import skew_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for documents. The variant only matters for rows with duplicate ids.
DOCUMENT_KEY = ("doc_id", "variant")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def shard_size(spark: SparkSession) -> ShardSize:
    """Return the session's limits on how much text a task indexes or counts at a time."""
    return ShardSize(budgets.SHARD_BYTES.get(spark), budgets.SHARD_DOCUMENTS.get(spark))


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, with all original columns nested in a `document` struct."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS variant", "struct(*) AS document"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` and `text` of each row."""
    return wrap_with_key(docs).selectExpr(*DOCUMENT_KEY, "document.text AS text")


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `docs` to `results` on the document key, then add or replace columns.

    `build_columns` receives the document's text and may reference columns of `results`, which are
    null for unmatched documents. The other columns of `docs` stay nested to avoid name collisions.
    """
    joined = skew_safe_join(wrap_with_key(docs), results, DOCUMENT_KEY, "left")
    return unwrap_document(joined, build_columns(F.col("document.text")))


def add_udf_fields(
    df: DataFrame, udf: Callable[[Column], Column], input_col: Column
) -> DataFrame:
    """Add the fields of a struct-valued UDF as columns, replacing any with the same name."""
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    result = udf.asNondeterministic()(input_col)
    computed = df.select(F.struct("*").alias("document"), result.alias("result"))
    fields = computed.schema["result"].dataType.names
    return unwrap_document(computed, {name: F.col("result")[name] for name in fields})


def unwrap_document(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `document` struct and add `new_columns`, replacing fields with the same name."""
    names = df.schema["document"].dataType.names
    selected = {name.lower(): F.col("document")[name].alias(name) for name in names}
    selected |= {name: column.alias(name) for name, column in new_columns.items()}
    return df.select(*selected.values())
