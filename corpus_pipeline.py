"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. Its output is materialized as Parquet and read by the next
stage, so an executor failure recomputes at most part of one stage.

In every stage, empty input produces empty output, and a very long text is processed in full by a
single worker. All stages except the last preserve the input columns, regardless of their names.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.language import LanguageProfiles, drop_unidentified, learn_profiles
from reelmine.llm.line_dedup import deduplicate_lines_and_filter
from reelmine.llm.packing import pack_documents
from reelmine.llm.queries import training_mix
from reelmine.llm.shingle_join import drop_near_duplicates
from reelmine.llm.tables import read_table
from reelmine.plans.staging import materialize, release


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    profiles: LanguageProfiles | None = None,
) -> DataFrame:
    """Drop documents that match none of the `profiles`, which by default are learned from `lang`.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are excluded from
    training but still classified, and each duplicate row is classified like any other. If no
    profiles can be learned, all texts containing letters are kept and a warning is issued.
    """
    profiles = profiles or learn_profiles(docs)
    if profiles.languages:
        return drop_unidentified(docs, profiles)
    docs_with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    if not docs_with_letters.isEmpty():
        warnings.warn(
            "no text has a lang to learn from, so no language is rejected", stacklevel=2
        )
    return docs_with_letters


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, then drop documents that retain under 25% of their text.

    Near-duplicate documents shrink this much and must be dropped here, because the next stage could
    no longer detect them. Among duplicate lines, the one with the smallest `doc_id` is kept. Rows
    with null or blank text or a null id are kept, and duplicate rows are treated identically.
    `n_chars` is recomputed.
    """
    deduplicated = deduplicate_lines_and_filter(
        docs, threshold=0.8, min_kept_share=0.25
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are 80% similar, keeping the smallest id.

    Rows with no words or a null id are kept, as are all rows that share a retained id.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target word count.

    A null source forms its own group, and null or blank text counts as zero words. Sampling is
    hash-based, so it is deterministic and treats duplicate rows identically.
    """
    return training_mix(docs).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences of 2,048 tokens.

    Null or empty text yields only the end token. Only texts longer than a sequence are split, and
    ties in length are broken by id. Returns one row per chunk; `doc_id` is the only input column
    retained.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
