"""Join binary labels to documents without shuffling most of the text.

Labels grow with the corpus and cannot be broadcast, but Bloom filters of their ids can. One filter
per class predicts each document's label. An id-only join finds the few mispredictions, and a third
filter built from those selects the documents that need a regular join. The result is exact.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.kernels.bloom import might_contain
from reelmine.llm.text import unwrap_document
from reelmine.plans.bloom import broadcast_filter
from reelmine.plans.staging import materialize_counted


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join `docs` on `doc_id` with the rows of `labels` whose `label_col` is 0 or 1.

    All columns of `docs` are preserved, except that the label overwrites a column of the same name.
    Null ids never match, and a document appears once per matching row in `labels`.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(
        F.expr("bigint(doc_id) AS doc_id"), F.col(label_col).cast("int").alias("answer")
    )
    class_counts = dict(labels.groupBy("answer").count().collect())
    maybe_negative, maybe_positive = (
        _build_doc_id_prefilter(labels.where(f"answer = {n}"), class_counts.get(n, 0))
        for n in (0, 1)
    )
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    predicted = keyed_docs.withColumn(
        "guess", F.when(maybe_positive, 1).when(maybe_negative, 0)
    ).where("guess IS NOT NULL")
    mispredicted = (
        predicted.select("doc_id", "guess")
        .join(labels, "doc_id", "left")
        .groupBy("doc_id")
        .agg(F.expr("count(*) = 1 AND bool_and(guess <=> answer) AS is_right"))
        .where("NOT is_right")
    )
    needs_join = _build_doc_id_prefilter(*materialize_counted(mispredicted))
    joined = (
        predicted.where(needs_join).join(labels, "doc_id").select("document", "answer")
    )
    verified = predicted.where(~needs_join).select("document", "guess")
    return unwrap_document(joined.union(verified), {label_col: F.col("answer")})


def _build_doc_id_prefilter(ids: DataFrame, id_count: int) -> Column:
    """Build a Bloom filter predicate testing whether `doc_id` is in `ids`, with false positives."""
    id_hash = F.xxhash64("doc_id")
    bloom_filter = broadcast_filter(ids.select(id_hash.alias("hash")), id_count)

    @F.arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter.value, hashes.to_numpy()))

    return might_contain_udf(id_hash)
