"""Queries that run each operator on a full table, all with the signature `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.extraction import (
    extract_main_text,
    fit_extractor,
    build_training_pages,
)
from reelmine.llm.filter_audit import QualityFilters, audit_filter_orders
from reelmine.llm.labels import join_labels
from reelmine.llm.language import identify_languages, learn_profiles
from reelmine.llm.lexical_search import rank_documents
from reelmine.llm.line_dedup import remove_repeated_lines
from reelmine.llm.mixing import MeasuredCorpus, Mix, assign_cyclic_weights
from reelmine.llm.neighbors import nearest_neighbors
from reelmine.llm.packing import pack_documents
from reelmine.llm.quality import evaluate_document_quality
from reelmine.llm.shingle_join import link_similar_documents
from reelmine.llm.tables import read_table
from reelmine.llm.token_counts import count_tokens, lead_and_paragraphs
from reelmine.llm.toxicity import ToxicityModel


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 80% similar to an earlier line in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return link_similar_documents(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    return evaluate_document_quality(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"failed_rules host host_rate".split(),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_extractor(build_training_pages(pages))
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and by section (first sentence and paragraphs)."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), lead_and_paragraphs("text")
    )
    return counts.selectExpr(
        "doc_id",
        "n_tokens",
        "sections[0].n_tokens AS lead_tokens",
        "n_tokens - sections[0].n_tokens AS body_tokens",
        "n_crossing",
        "sections.n_tokens AS section_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the `training_mix`."""
    return training_mix(read_table(spark, data_dir, "documents")).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not `held_out`."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 4 = 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = learn_profiles(docs.where("NOT held_out"))
    predictions = identify_languages(
        docs.select("doc_id", "held_out", "text"), profiles
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, k=50)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removal counts at each step of all 120 permutations of five filters."""
    evaluated = QualityFilters().apply(
        read_table(spark, data_dir, "documents"), part="source"
    )
    labeled = evaluated.join(read_table(spark, data_dir, "labels"), "doc_id", "left")
    losses = {"good_lost": F.expr("quality = 1"), "toxic_lost": F.expr("toxic = 1")}
    return audit_filter_orders(labeled, losses=losses)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of the 80% that are not `held_out`."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 5 = 0")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored = ToxicityModel.learn(join_labels(docs, labels, "toxic")).score(docs)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def training_mix(docs: DataFrame) -> Mix:
    """Sample 150% of the corpus words with cyclic source weights 3, 1, 2 and at most two epochs."""
    corpus = MeasuredCorpus.of(docs)
    return corpus.mix(
        assign_cyclic_weights(corpus.sources(), (3, 1, 2)), share=1.5, max_repeats=2
    )
