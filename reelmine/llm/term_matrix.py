"""A sparse document-term matrix with a single dictionary for the whole corpus.

Each task splits its documents into shards and encodes each shard with a local vocabulary. Term ids
are assigned by shuffling only these vocabularies into hash buckets, so even the most frequent word
is shuffled just once per shard and the dictionary stays distributed. The ids are then cogrouped
with their shards.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from reelmine.llm import budgets
from reelmine.llm.kernels import term_matrix as kernel
from reelmine.llm.text import shard_size, sanitize_text
from reelmine.plans.joins import repartition_and_group
from reelmine.plans.staging import materialize, measure


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies for each document.

    Attributes:
        rows: `shard, row, document`: each document's position and its retained columns.
        dictionary: `term_id, word`, with one row per distinct word in the corpus.
        coded: each shard's encoded documents, cogrouped with the term ids for its local codes.
    """

    rows: DataFrame
    dictionary: DataFrame
    coded: PandasCogroupedOps

    @classmethod
    def of(cls, docs: DataFrame, *extra_cols: Column | str) -> "TermMatrix":
        """Build the matrix from each row's full `text`, retaining `doc_id` and `extra_cols`.

        Words are split on ASCII whitespace and compared exactly, including case. Every row of
        `docs` gets a matrix row, which is empty for a null or blank text. A very long text gets its
        own shard and must fit in one worker's memory. Empty input produces empty tables.
        """
        spark = docs.sparkSession
        texts = docs.select(
            sanitize_text("text").alias("text"),
            F.struct("doc_id", *extra_cols).alias("document"),
        )
        document_type = to_arrow_type(texts.schema["document"].dataType.toNullable())
        encoded, stats = measure(
            texts.mapInArrow(
                partial(kernel.encode_shards, size=shard_size(spark)),
                from_arrow_schema(kernel.build_encoded_schema(document_type)),
            ),
            words="sum(array_size(words))",
        )
        term_ids = materialize(
            _assign_term_ids(encoded.where("words IS NOT NULL"), stats.words)
        )
        documents = encoded.where("document IS NOT NULL")
        codes = repartition_and_group(
            documents.select("shard", "row", "codes"), "shard"
        )
        ids = repartition_and_group(
            term_ids.where("shard IS NOT NULL").drop("words"), "shard"
        )
        dictionary = term_ids.where("shard IS NULL").selectExpr(
            "inline(arrays_zip(term_ids, words)) AS (term_id, word)"
        )
        return cls(
            documents.select("shard", "row", "document"), dictionary, codes.cogroup(ids)
        )

    def shards(self) -> DataFrame:
        """Return each shard in CSR format, as `shard, row_bounds, term_ids, counts`.

        Consecutive offsets in `row_bounds` delimit a document's ascending term ids and counts.
        """
        schema = "shard bigint, row_bounds array<int>, term_ids array<bigint>, counts array<int>"
        return self.coded.applyInArrow(kernel.list_shard, schema)

    def row_sizes(self) -> DataFrame:
        """Return each `document` with its row sum, `n_words`, and nonzero count, `n_distinct`.

        Both are computed in the same task that builds the shard's matrix.
        """
        sizes = self.coded.applyInArrow(
            kernel.measure_shard,
            "shard bigint, row int, n_words bigint, n_distinct bigint",
        )
        # Spark cannot estimate how many rows the shards expand to, and might broadcast them.
        return self.rows.join(sizes.hint("merge"), ["shard", "row"]).drop(
            "shard", "row"
        )


def _assign_term_ids(vocab_pages: DataFrame, word_count: int | None) -> DataFrame:
    num_buckets = budgets.BUCKET_WORDS.tasks_for(vocab_pages.sparkSession, word_count)
    bucketed_words = vocab_pages.select("shard", "row", "words").mapInArrow(
        partial(kernel.deal_words, buckets=num_buckets),
        "bucket int, shard bigint, codes array<int>, words array<string>",
    )

    def assign_ids_in_bucket(bucket: pa.Table) -> pa.Table:
        return kernel.assign_term_ids(bucket, num_buckets)

    by_bucket = bucketed_words.repartitionById(num_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        assign_ids_in_bucket, from_arrow_schema(kernel.TERM_ID_SCHEMA)
    )
