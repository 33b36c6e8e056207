"""Corpus-wide removal of exact and near-duplicate lines.

This is an exact set-similarity join with prefix, positional and length filters (Xiao, Wang, Lin and
Yu, 2008). One earlier match is enough to remove a line, so its best candidate is verified first.
Only lines that remain unmatched are compared with all their candidates, which avoids expanding a
large cluster of near-duplicates into all its pairs.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.llm import budgets
from reelmine.llm.kernels.lines import (
    describe_lines,
    filter_posting_lists,
    pack_entries,
    verify_pairs,
)
from reelmine.llm.prefix_index import Rarity, threshold_to_fraction, add_page_counts
from reelmine.llm.text import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_document_results,
    wrap_with_key,
    select_keyed_texts,
    unwrap_document,
)
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.staging import materialize, measure, stores_only_result

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_EARLIER_LINE_KEY = [f"earlier_{name}" for name in _LINE_KEY]
_SET_COLUMNS = [*_LINE_KEY, "size", "bits_low", "bits_high"]
_SET_SCHEMA = "doc_id bigint, variant int, line_no int, size int, bits_low bigint, bits_high bigint"


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line whose similarity to an earlier line is at least `threshold`.

    Lines are ordered by `doc_id`, then by position in the `text`. Similarity is the Jaccard index
    of the word sets, with ASCII letters lowercased. An earlier line counts as a match even if it is
    itself removed, so the result does not depend on processing order.

    Returns every row with its `text` rewritten, `n_lines` (the original non-blank line count) and
    `n_removed`, overwriting any columns with those names. Blank lines and null texts are preserved.
    Rows with a null id are excluded from deduplication. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by hash.
    Each text must fit in one worker's memory. Empty input produces empty output.
    """
    keyed_texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    return join_document_results(
        docs,
        _find_retained_lines(keyed_texts, threshold_to_fraction(threshold)),
        _build_deduplicated_columns,
    )


def deduplicate_lines_and_filter(
    docs: DataFrame, threshold: float = 0.8, min_kept_share: float = 0.25
) -> DataFrame:
    """Deduplicate lines as in `remove_repeated_lines` and drop documents with too little text left.

    A document is dropped if it loses all its non-blank lines or retains less than `min_kept_share`
    of its bytes. Such a remainder is just the added or changed lines of a near-duplicate document.
    The output has the same columns as `docs`.
    """
    keyed_texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    retained_lines = _find_retained_lines(keyed_texts, threshold_to_fraction(threshold))
    original_text = F.col("document.text")
    deduped_text = _build_deduplicated_columns(original_text)["text"]
    min_bytes = F.when(F.size("kept") > 0, min_kept_share).otherwise(
        1
    ) * F.octet_length(original_text)
    retained_docs = skew_safe_join(
        wrap_with_key(docs), retained_lines, DOCUMENT_KEY, "left"
    ).where(original_text.isNull() | (F.octet_length(deduped_text) >= min_bytes))
    return unwrap_document(retained_docs, {"text": deduped_text})


@stores_only_result
def _find_retained_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the retained non-blank line numbers as `kept`, for each document that has any."""
    rarity = Rarity.of(docs, width=1)
    lines, index_stats = measure(
        _deduplicate_word_sets(docs, rarity, threshold),
        entries="sum(size(rare) + size(frequent))",
    )
    buckets = budgets.BUCKET_ENTRIES.tasks_for(docs.sparkSession, index_stats.entries)
    candidates = materialize(_find_candidate_entries(lines, buckets, rarity, threshold))
    line_texts = materialize(_look_up_line_texts(candidates, docs))

    paired_entries = candidates.where("earlier_doc_id IS NOT NULL")
    best_pairs = paired_entries.groupBy(*_LINE_KEY).agg(
        F.min(F.struct("distance", *_EARLIER_LINE_KEY)).alias("best")
    )
    initial_matches = materialize(
        _verify_candidates(
            best_pairs.select(*_LINE_KEY, "best.*"), line_texts, threshold
        )
    )

    eligible_entries = candidates.where("earlier_doc_id IS NOT NULL OR pages > 1")
    probes = eligible_entries.join(initial_matches, _LINE_KEY, "left_anti")
    remaining_matches = _verify_candidates(
        _generate_candidate_pairs(probes, candidates, threshold), line_texts, threshold
    )
    duplicates = initial_matches.union(remaining_matches).withColumnRenamed(
        "line_no", "removed_no"
    )
    return (
        lines.select(*_LINE_KEY)
        .unionByName(duplicates, allowMissingColumns=True)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(
                "array_except(collect_list(line_no), collect_list(removed_no)) AS kept"
            )
        )
    )


def _deduplicate_word_sets(
    docs: DataFrame, rarity: Rarity, threshold: Fraction
) -> DataFrame:
    """Deduplicate lines by word set, keeping the earliest line as the representative."""
    extract_features = partial(
        describe_lines,
        levels=rarity.levels,
        first_frequent=rarity.first_frequent,
        threshold=threshold,
    )
    line_features = docs.mapInArrow(
        extract_features,
        f"{_SET_SCHEMA}, rare array<bigint>, frequent array<bigint>,"
        "print_high bigint, print_low bigint",
    )
    earliest_line = F.min(F.struct(*_SET_COLUMNS, "rare", "frequent")).alias("first")
    return (
        line_features.groupBy("print_high", "print_low")
        .agg(earliest_line)
        .select("first.*")
    )


def _find_candidate_entries(
    lines: DataFrame, buckets: int, rarity: Rarity, threshold: Fraction
) -> DataFrame:
    """Return the index entries the filters cannot prune, each with its best earlier candidate."""
    rare = lines.selectExpr(
        *_SET_COLUMNS, "0 AS position", "1 AS pages", "0 AS page", "rare AS tokens"
    )
    entries = lines.select(
        *_SET_COLUMNS, F.size("rare").alias("skipped"), F.posexplode("frequent")
    )
    frequent = add_page_counts(entries.withColumnRenamed("col", "token")).select(
        *_SET_COLUMNS,
        F.expr("skipped + pos"),
        "pages",
        hash_bucket("pages", *_LINE_KEY),
        F.array("token"),
    )
    packed = rare.union(frequent).mapInArrow(
        partial(pack_entries, buckets=buckets), "bucket bigint, entries binary"
    )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return filter_posting_lists(bucket, threshold)

    return packed.groupBy("bucket").applyInArrow(
        filter_bucket,
        f"{_SET_SCHEMA}, token bigint, position int, pages int, page int, distance bigint,"
        "earlier_doc_id bigint, earlier_variant int, earlier_line_no int",
    )


def _look_up_line_texts(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the text of each line referenced by `entries` and return it as `line`."""
    line_numbers = entries.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("wanted")
    )
    return (
        skew_safe_join(docs, line_numbers, DOCUMENT_KEY)
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            *DOCUMENT_KEY,
            "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS line)))",
        )
        .dropDuplicates(_LINE_KEY)
    )


def _generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each probe with earlier entries that pass the filters, across all posting list pages."""
    numerator, denominator = threshold.as_integer_ratio()
    max_size_expr = f"({denominator}L * size - {denominator + numerator}L * position) DIV {numerator}"
    later = probes.selectExpr(
        *_SET_COLUMNS,
        "token",
        f"{max_size_expr} AS reach",
        "explode(sequence(0, pages - 1)) AS page",
    )
    aliased_cols = [f"{name} AS earlier_{name}" for name in _SET_COLUMNS]
    earlier = entries.selectExpr(
        *aliased_cols, "token", f"{max_size_expr} AS earlier_reach", "page"
    )
    hamming_expr = "bit_count(bits_low ^ earlier_bits_low) + bit_count(bits_high ^ earlier_bits_high)"
    return (
        skew_safe_join(later, earlier, ["token", "page"])
        .where("earlier_size <= reach AND size <= earlier_reach")
        .where(
            f"({hamming_expr}) * {denominator + numerator}L <= (size + earlier_size) * {denominator - numerator}L"
        )
        .where(F.array(*_EARLIER_LINE_KEY) < F.array(*_LINE_KEY))
        .select(*_LINE_KEY, *_EARLIER_LINE_KEY)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, line_texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    pairs = skew_safe_join(candidates, line_texts, _LINE_KEY)
    pairs = skew_safe_join(
        pairs, line_texts.toDF(*_EARLIER_LINE_KEY, "earlier_line"), _EARLIER_LINE_KEY
    )
    return pairs.select(*_LINE_KEY, "line", "earlier_line").mapInArrow(
        partial(verify_pairs, threshold=threshold),
        "doc_id bigint, variant int, line_no int",
    )


def _has_word(line: Column) -> Column:
    """Check whether a line contains a word.

    The first-character check nearly always short-circuits, avoiding decoding the line for the regex.
    """
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _build_deduplicated_columns(text: Column) -> dict[str, Column]:
    """Build the deduplicated `text` (blank and `kept` lines only) and the line count columns."""
    retained_indices = F.coalesce("kept", F.array())
    has_id = F.col("doc_id").isNotNull()

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.transform(lines, lambda line, i: F.when(~_has_word(line), i))
        output_indices = F.sort_array(
            F.concat(retained_indices, F.array_compact(blank_indices))
        )
        return F.array_join(F.transform(output_indices, lambda i: lines[i]), "\n")

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    n_lines = F.size(F.filter(lines, _has_word)).cast("bigint")
    # Bind the lines to a lambda argument so the text is split once, not once per selected line.
    deduped_text = F.transform(F.array(lines), rebuild_text)[0]
    return {
        "text": F.when(has_id & text.isNotNull(), deduped_text).otherwise(text),
        "n_lines": n_lines,
        "n_removed": F.when(has_id, n_lines - F.size(retained_indices)).otherwise(0),
    }
