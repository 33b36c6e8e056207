"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

Uses the two set-relation optimizations of Wang, Qin, Lin, Zhang and Chang (2017). First, posting
lists are sorted into blocks by size and position, so a probe can skip the tail of a block. Second,
highly similar sets are grouped into bundles, where each member's overlaps are derived from those of
one pivot. Bundle assignment is hash-based, which affects the runtime but never the result.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_bucket
from reelmine.llm import budgets
from reelmine.llm.kernels import bundles as kernel
from reelmine.llm.prefix_index import Rarity, threshold_to_fraction, add_page_counts
from reelmine.llm.text import DOCUMENT_KEY, wrap_with_key, select_keyed_texts
from reelmine.operators.graph.components import connected_components
from reelmine.plans.joins import join_both_ends, skew_safe_join
from reelmine.plans.staging import materialize, stores_only_result

_PRINT = ["print_high", "print_low"]
_ENDS = {"left": "left_{}", "right": "right_{}"}
# Prefixes are extended by this many tokens, so a match must co-occur in this many more posting
# lists. This avoids comparing long documents that share a rare shingle by chance.
_EXTRA_HITS = 3


def link_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `width` consecutive words of the ASCII-lowercased `text`, compared by a 56-bit
    hash. A text with fewer words yields one shingle. Null or blank text has no links.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows it links to directly). Duplicate
    rows link to each other. Rows with a null id have no links and a null component. Other columns
    are ignored. Each text must fit in one worker's memory. Empty input returns no rows.

    Counting links in a near-duplicate cluster requires comparing all pairs of its bundles. If
    `count_links` is false, `n_links` is omitted and already connected bundles are not compared.
    """
    return _link(docs, width, threshold_to_fraction(threshold), count_links).drop(
        "variant"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with no words or a null id are kept, as are all rows that share a retained id.
    """
    clusters = _link(docs, width, threshold_to_fraction(threshold), count_links=False)
    duplicates = clusters.where("doc_id <> component_id")
    deduped = skew_safe_join(wrap_with_key(docs), duplicates, DOCUMENT_KEY, "left_anti")
    return deduped.select("document.*")


@stores_only_result
def _link(
    docs: DataFrame, width: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    if width < 1:
        raise ValueError(f"a shingle needs at least one word, not {width}")
    docs = select_keyed_texts(docs)
    rarity = Rarity.of(docs, width)
    describe_sets = partial(
        kernel.describe_sets,
        width=width,
        levels=rarity.levels,
        threshold=threshold,
        extra=_EXTRA_HITS,
    )
    signatures = materialize(
        docs.mapInArrow(
            describe_sets,
            "doc_id bigint, variant int, size bigint, print_high bigint, print_low bigint,"
            "family_keys array<bigint>, prefix array<bigint>",
        )
    )
    is_valid = F.expr("doc_id IS NOT NULL AND size > 0")
    sets = materialize(_deduplicate_sets(signatures.where(is_valid)))
    members = materialize(_assign_bundles(sets))
    candidates = materialize(
        _find_candidate_bundle_pairs(sets, members, rarity, threshold)
    )
    bundles = materialize(_pack_bundles(docs, sets, members, candidates, width))
    find_links = _links if count_links else _find_spanning_links
    links = materialize(find_links(bundles, members, candidates, threshold))

    linked = skew_safe_join(
        signatures.where(is_valid), _assign_components(sets, links), _PRINT
    )
    skipped = signatures.where(~is_valid).selectExpr(
        "*", "doc_id AS component_id", "0L AS n_links"
    )
    results = linked.unionByName(skipped).selectExpr(
        *DOCUMENT_KEY, "size AS n_shingles", "component_id", "n_links"
    )
    return results if count_links else results.drop("n_links")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its first document and the number of `copies`."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "size", "family_keys", "prefix")).alias(
        "first"
    )
    return (
        rows.groupBy(*_PRINT)
        .agg(first_doc, F.count("*").alias("copies"))
        .select(
            *_PRINT,
            "first.*",
            "copies",
            F.monotonically_increasing_id().alias("set_id"),
        )
    )


def _assign_bundles(sets: DataFrame) -> DataFrame:
    """Return `set_id, bundle` for sets that share a bundle; all others are implicit singletons.

    Each set is assigned to the family of its most frequent key, and large families are split into
    several bundles. A bundle's id is its smallest `set_id`.
    """
    spark = sets.sparkSession
    keys = sets.select("set_id", "size", F.explode("family_keys").alias("family"))
    key_counts = keys.groupBy("family").count().where("count > 1")
    assignments = materialize(
        skew_safe_join(keys, key_counts, "family")
        .groupBy("set_id", "size")
        .agg(F.expr("max(struct(count, family)).family AS family"))
    )
    load_factor = F.greatest(
        F.count("*") / budgets.BUNDLE_SETS.get(spark),
        F.sum("size") / budgets.BUNDLE_SHINGLES.get(spark),
    )
    families = assignments.groupBy("family").agg(F.ceil(load_factor).alias("parts"))
    return (
        skew_safe_join(assignments, families, "family")
        .groupBy("family", hash_bucket("parts", "set_id"))
        .agg(F.collect_list("set_id").alias("set_ids"), F.min("set_id").alias("bundle"))
        .where("size(set_ids) > 1")
        .select(F.explode("set_ids").alias("set_id"), "bundle")
    )


def _find_candidate_bundle_pairs(
    sets: DataFrame, members: DataFrame, rarity: Rarity, threshold: Fraction
) -> DataFrame:
    """Return `left, right` bundle pairs that co-occur in enough posting lists to possibly match.

    A bundle has one posting per list, using the loosest bounds among its members. Long lists are
    split into pages; each pair of pages is compared in a `cell`, where `side` identifies the page.
    """
    numer, denom = threshold.as_integer_ratio()
    reach = f"({denom} * size - {denom + numer}L * greatest(pos - {_EXTRA_HITS}, 0)) DIV {numer}"

    def build_postings(prefixes: DataFrame, bundle_col: str) -> DataFrame:
        return prefixes.select(bundle_col, "size", F.posexplode("prefix")).selectExpr(
            "col AS token", f"{bundle_col} AS bundle", "size", f"{reach} AS reach"
        )

    prefixes = materialize(
        sets.select("set_id", "size", "prefix").join(members, "set_id", "left")
    )
    bundle_postings = materialize(
        build_postings(prefixes.where("bundle IS NOT NULL"), "bundle")
        .groupBy("token", "bundle")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    postings = build_postings(prefixes.where("bundle IS NULL"), "set_id").union(
        bundle_postings
    )
    is_frequent = F.col("token") >= rarity.first_frequent
    cells = (
        add_page_counts(postings.where(is_frequent))
        .withColumn("page", hash_bucket("pages", "bundle"))
        .withColumn("other_page", F.expr("explode(sequence(0, pages - 1))"))
        .selectExpr(
            *postings.columns,
            "bigint(least(page, other_page)) * pages + greatest(page, other_page) AS cell",
            "int(sign(other_page - page)) AS side",
        )
        .union(postings.where(~is_frequent).selectExpr("*", "0L AS cell", "0 AS side"))
    )
    min_overlap = f"(min(size) * {numer} + {denom - 1}) DIV {denom}"
    return (
        cells.repartition("token", "cell")
        .sortWithinPartitions("token", "cell", "size", F.desc("reach"))
        .mapInArrow(kernel.probe_lists, "left bigint, right bigint, size bigint")
        .groupBy("left", "right")
        .agg(
            F.expr(
                f"count(*) >= least({1 + _EXTRA_HITS}, {min_overlap}) AS has_enough_hits"
            )
        )
        .where("has_enough_hits")
        .select("left", "right")
    )


def _pack_bundles(
    docs: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    width: int,
) -> DataFrame:
    """Return `bundle, sets` for the bundles to be compared, recomputing shingles only for those."""
    endpoints = candidates.selectExpr("explode(array(left, right)) AS set_id")
    required_sets = members.union(
        endpoints.selectExpr("set_id", "set_id AS bundle")
    ).distinct()
    doc_keys = sets.select("set_id", "copies", *DOCUMENT_KEY).join(
        required_sets, "set_id"
    )
    return (
        skew_safe_join(docs, doc_keys, DOCUMENT_KEY)
        .select("bundle", "set_id", "copies", "text")
        .mapInArrow(
            partial(kernel.whole_sets, width=width),
            "bundle bigint, set_id bigint, copies bigint, shingles binary",
        )
        .groupBy("bundle")
        .agg(F.expr("collect_set(struct(set_id, copies, shingles)) AS members"))
        .mapInArrow(kernel.pack_bundles, "bundle bigint, sets binary")
    )


def _links(
    bundles: DataFrame, members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `set_id, anchor, links` for matches within bundles and between candidate pairs."""
    between = join_both_ends(candidates, bundles, "bundle", _ENDS).select(
        "left_sets", "right_sets"
    )
    within = bundles.join(members, "bundle", "left_semi").selectExpr(
        "sets AS left_sets", "binary(NULL) AS right_sets"
    )
    return between.union(within).mapInArrow(
        partial(kernel.link_bundles, threshold=threshold),
        "set_id bigint, anchor bigint, links bigint",
    )


def _find_spanning_links(
    bundles: DataFrame, members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a subset of `_links` that yields the same connected components.

    Each bundle is first compared with its lowest-id candidate only. Remaining pairs are skipped if
    all their sets are already in one component, since they cannot change connectivity.
    """
    first_pairs = materialize(
        candidates.groupBy("right").agg(F.min("left").alias("left"))
    )
    links = materialize(_links(bundles, members, first_pairs, threshold))
    labels = connected_components(links.selectExpr("set_id AS src", "anchor AS dst"))
    label_ranges = (
        bundles.select("bundle")
        .join(members, "bundle", "left")
        .selectExpr("bundle", "coalesce(set_id, bundle) AS id")
        .join(labels, "id", "left")
        .groupBy("bundle")
        .agg(
            *[
                F.expr(f"{agg}(coalesce(component, id)) AS {agg}")
                for agg in ("min", "max")
            ]
        )
    )
    remaining = candidates.join(first_pairs, ["left", "right"], "left_anti")
    cross_component = join_both_ends(
        remaining, materialize(label_ranges), "bundle", _ENDS
    ).where("least(left_min, right_min) < greatest(left_max, right_max)")
    return links.union(
        _links(bundles, members.limit(0), materialize(cross_component), threshold)
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `component_id` and `n_links` for each document fingerprint."""
    edges = links.where("set_id <> anchor").selectExpr("set_id AS src", "anchor AS dst")
    labels = connected_components(edges).withColumnRenamed("id", "set_id")
    labeled = (
        sets.select(*_PRINT, "set_id", "doc_id", "copies")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(labels, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    component_ids = labeled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_safe_join(labeled, component_ids, "component").selectExpr(
        *_PRINT, "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
