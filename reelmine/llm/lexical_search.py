"""Ranked lexical search by pipelined term partitioning (Moffat, Webber, Zobel, Baeza-Yates, 2007).

The vocabulary is split into a few term partitions (*owners*). Each bundle of queries (*items*)
passes through them in order, with one cogroup per partition, forwarding its sparse score
accumulators. The last partition selects the top documents. The rarest terms are processed first,
so the shuffled accumulators are small and the large ones for frequent terms stay task-local.

A term's full posting list is never collected in one place: documents are sharded as they are read,
and each shard has its own pipeline.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.functions.numeric import hash_bucket
from reelmine.llm import budgets
from reelmine.llm.kernels import postings as kernel
from reelmine.llm.kernels.shards import SHARDS_PER_TASK
from reelmine.llm.text import shard_size, sanitize_text
from reelmine.plans.bloom import broadcast_filter
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import empty_table, materialize, measure
from reelmine.sources.versioned import VersionedTable

_SHARD_BUNDLE_KEY = ["shard", "bundle"]
# The last partition holds terms found in over 1/16 of the documents. Each earlier partition holds
# terms that are 8 times rarer.
_LAST_OWNER_RARITY, _RARITY_STEP = 16, 8
_CORPUS_TOTALS = {
    "documents": "coalesce(sum(if(term IS NULL, holders, 0)), 0)",
    "total_length": "coalesce(sum(total_length), 0)",
}


@dataclass(frozen=True)
class SearchItems:
    """Tokenized search queries, stored as distinct `item_id, term, hash` rows.

    Rows with the same `item_id`, including null, form one query with the terms of all their texts.
    """

    terms: DataFrame
    term_count: int
    item_count: int

    @classmethod
    def of(cls, queries: DataFrame) -> "SearchItems":
        """Tokenize each row's full `text`. Columns other than `item_id` and `text` are ignored."""
        texts = queries.select(
            F.expr("bigint(item_id) AS item_id"), sanitize_text("text").alias("text")
        )
        terms = texts.mapInArrow(
            kernel.item_terms, "item_id bigint, term string, hash bigint"
        )
        distinct_terms, counts = measure(terms.distinct(), terms="count(*)")
        return cls(
            distinct_terms,
            counts.terms,
            distinct_terms.select("item_id").distinct().count(),
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index of a corpus.

    A term is a sequence of ASCII letters (lowercased), digits and non-ASCII characters.

    Attributes:
        postings: see `kernels.postings.POSTING_SCHEMA`.
        documents: the number of documents with at least one term.
        total_length: the total number of term occurrences in those documents.
        only_for: the queries a partial index is restricted to, or None for a full index.
    """

    postings: DataFrame
    documents: int
    total_length: int
    only_for: SearchItems | None = None

    @classmethod
    def of(cls, docs: DataFrame, only_for: SearchItems | None = None) -> "LexicalIndex":
        """Index the full `text` of every row, in one pass without a shuffle.

        If `only_for` is set, the index omits most other terms and supports only those queries.

        Null and empty texts have no terms and never match. A very long text gets its own shard and
        must fit in one worker's memory. Every row counts as a document, including duplicates and
        rows with a null `doc_id`. Other columns are ignored.
        """
        postings, totals = measure(_build_postings(docs, only_for), **_CORPUS_TOTALS)
        return cls(postings, totals.documents, totals.total_length, only_for)

    def search(
        self,
        queries: SearchItems,
        k: int = 50,
        k1_tenths: int = 20,
        b_percent: int = 50,
        owners: int = 4,
    ) -> DataFrame:
        """Return the top `k` documents per query by BM25 score, as `item_id, rank, doc_id, score`.

        Scores are integers, so they do not depend on summation order or the number of `owners`.
        For N documents with L terms in total, a term with document frequency df has the IDF weight
        `floor(1000 ln((2N + 2) / (2df + 1)))`. A document of n terms has the normalized length
        `m = 100 - b_percent + (b_percent n N) div L`. Each distinct query term that occurs tf times
        in the document contributes its weight times `(10^9 tf) div (1000 tf + k1_tenths m)`.

        Ranks start at 1, with ties broken by ascending `doc_id`, nulls last. Only positive scores
        are returned, so a query without terms yields no rows, as does an empty index or query set.
        """
        if min(k, owners) < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k and owners must be positive, k1 not negative and b from 0 to 100"
            )
        if self.only_for and queries is not self.only_for:
            raise ValueError("this index holds just the terms of other items")
        spark = self.postings.sparkSession
        if not (self.documents and queries.item_count):
            return empty_table(
                spark, "item_id bigint, rank int, doc_id bigint, score bigint"
            )
        num_bundles = math.ceil(queries.item_count / budgets.BUNDLE_ITEMS.get(spark))
        routes = materialize(self._routes(queries.terms, num_bundles, owners))
        saturation = kernel.TermSaturation(
            self.documents, self.total_length, k1_tenths, b_percent
        )

        accumulator_schema = from_arrow_schema(kernel.ACCUMULATOR_SCHEMA).toDDL()
        result_schema = "item_id bigint, doc_id bigint, score bigint"
        stages = [
            (partial(kernel.pass_on, saturation=saturation), accumulator_schema)
        ] * (owners - 1)
        stages.append(
            (partial(kernel.select_best, saturation=saturation, k=k), result_schema)
        )
        scores = empty_table(spark, accumulator_schema)
        for owner, stage in enumerate(stages):
            postings = self._lists(routes.where(f"owner = {owner}"), num_bundles)
            scores = (
                postings.groupBy(*_SHARD_BUNDLE_KEY)
                .cogroup(scores.groupBy(*_SHARD_BUNDLE_KEY))
                .applyInArrow(*stage)
            )
        return self._best_of_shards(scores, k)

    def _routes(self, terms: DataFrame, num_bundles: int, owners: int) -> DataFrame:
        """Return the `owner`, IDF `weight` and matching `item_ids` for each term and bundle."""
        divisors = (
            _LAST_OWNER_RARITY * _RARITY_STEP**step for step in range(owners - 1)
        )
        owner_expr = " + ".join(
            f"int(holders > {self.documents // divisor})" for divisor in divisors
        )
        idf_expr = f"floor(1000 * ln({2 * self.documents + 2}D / (2 * holders + 1)))"
        term_weights = (
            self.postings.groupBy("term")
            .agg(F.sum("holders").alias("holders"))
            .selectExpr("term", f"{owner_expr or 0} AS owner", f"{idf_expr} AS weight")
        )
        return (
            skew_safe_join(terms, term_weights.where("weight > 0"), "term")
            .groupBy(
                "term",
                "owner",
                "weight",
                hash_bucket(num_bundles, "item_id").alias("bundle"),
            )
            .agg(F.expr("collect_list(struct(item_id)).item_id AS item_ids"))
        )

    def _lists(self, routes: DataFrame, num_bundles: int) -> DataFrame:
        """Return one term partition's posting lists and document lengths per shard and bundle."""
        postings = self.postings.select("shard", "term", "slots", "counts")
        doc_lengths = self.postings.where("term IS NULL").selectExpr(
            "shard",
            f"explode(sequence(0, {num_bundles - 1})) AS bundle",
            "counts",
            "doc_ids",
        )
        routed_postings = skew_safe_join(postings, routes, "term").drop("term", "owner")
        combined = routed_postings.unionByName(doc_lengths, allowMissingColumns=True)
        # Re-alias the columns so Spark does not detect a self-join with earlier stages' postings.
        return combined.toDF(*combined.columns)

    def _best_of_shards(self, shard_results: DataFrame, k: int) -> DataFrame:
        """Merge per-shard top-k results in two stages, so no single task receives all of them."""
        num_shards = self.documents / budgets.SHARD_DOCUMENTS.get(
            shard_results.sparkSession
        )
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        bucketed = shard_results.withColumn(
            "heat", hash_bucket(math.ceil(math.sqrt(num_shards)), "doc_id")
        )
        bucket_top_k = top_per_group(bucketed, ["item_id", "heat"], order, k)
        return top_per_group(bucket_top_k, ["item_id"], order, k).selectExpr(
            "item_id", "place AS rank", "doc_id", "score"
        )


class IndexStore:
    """A full `LexicalIndex` persisted in a directory and built incrementally from batches.

    Each batch appends its own shards and becomes visible only once complete. IDF weights and
    normalized lengths are computed at query time, so scores match those of a full rebuild.
    Concurrent writers to the same directory are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = from_arrow_schema(kernel.POSTING_SCHEMA).toDDL()
        self.table = VersionedTable(spark, f"{path}/postings", schema)

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index `docs` as `LexicalIndex.of` does, without deduplicating against earlier batches.

        Batch ids increase from 0. A batch that is already stored is skipped, so the write is
        idempotent and safe to retry after any failure.
        """
        if batch_id in self.table.versions():
            return
        if batch_id < (min_batch_id := self.table.next_version()):
            raise ValueError(
                f"a new batch needs a number from {min_batch_id} on, not {batch_id}"
            )
        shards = self.table.read().where("term IS NULL")
        (shard_offset,) = shards.selectExpr(
            f"coalesce(max(shard % {SHARDS_PER_TASK}) + 1, 0)"
        ).first()
        self.table.merge(
            batch_id,
            _build_postings(docs).withColumn("shard", F.col("shard") + shard_offset),
        )

    def read(self, before: int | None = None) -> LexicalIndex:
        """Load all batches, or those with ids below `before`. With no batches, the index is empty."""
        postings = self.table.read(before)
        totals = (
            postings.where("term IS NULL").selectExpr(*_CORPUS_TOTALS.values()).first()
        )
        return LexicalIndex(postings, *totals)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """Index `docs` for only the terms in `queries` and return the `LexicalIndex.search` results."""
    tokenized_queries = SearchItems.of(queries)
    return LexicalIndex.of(docs, only_for=tokenized_queries).search(
        tokenized_queries, k
    )


def _build_postings(docs: DataFrame, only_for: SearchItems | None = None) -> DataFrame:
    term_filter = only_for and broadcast_filter(
        only_for.terms.select("hash"), only_for.term_count
    )
    index_partition = partial(
        kernel.index_shards, size=shard_size(docs.sparkSession), wanted=term_filter
    )
    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(index_partition, from_arrow_schema(kernel.POSTING_SCHEMA))
