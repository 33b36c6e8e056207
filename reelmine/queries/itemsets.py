"""Basket and frequent itemset queries.

Unless noted otherwise, a movie itemset is frequent if at least 1% of users, with a minimum of 30,
have rated every movie in it.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmine.functions.numeric import ceil_fraction
from reelmine.jobs import itemsets as itemset_jobs
from reelmine.operators.itemsets import baskets, containment, mining, rules, son
from reelmine.plans.staging import materialize, scratch_path
from reelmine.queries.inputs import user_entries
from reelmine.sources import layouts, writers
from reelmine.sources.tables import read_table, table_path

MOVIE_SET_SHARE, MOVIE_SET_FLOOR = 0.01, 30
TAG_SET_SHARE, TAG_SET_FLOOR = 0.005, 4
MOVIE_PAIR_SUPPORT = 20
USER_SET_SUPPORT = 200


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct rated movies as a single array in ascending order."""
    baskets_df = baskets.whole_baskets(user_entries(spark, data_dir))
    return baskets_df.toDF("user_id", "movie_ids", "basket_size")


def movie_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's distinct raters in ascending order, in pages of 1000."""
    entries = baskets.basket_entries(read_table(spark, data_dir, "ratings"), "movie")
    return baskets.paged_baskets(entries).toDF(
        "movie_id", "page_no", "user_ids", "basket_size"
    )


def incidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse user-movie incidence matrix, with zero-based indices in id order."""
    return baskets.incidence_matrix(read_table(spark, data_dir, "ratings"))


def frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual movies that meet the minimum support, with their support counts."""
    entries = user_entries(spark, data_dir)
    return mining.frequent_items(entries, _movie_min_support(entries)).toDF(
        "movie_id", "support"
    )


def frequent_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie pairs co-rated by at least 20 users."""
    pairs = mining.frequent_pairs(user_entries(spark, data_dir), MOVIE_PAIR_SUPPORT)
    return pairs.withColumnsRenamed({"item_a": "movie_a", "item_b": "movie_b"})


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the itemset job to mine all frequent movie itemsets."""
    min_support = _movie_min_support(user_entries(spark, data_dir))
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "movie-sets")
    return _sized(
        itemset_jobs.frequent_sets(
            spark, "user", ratings_path, min_support, output_path
        ).rows,
        "movie_ids",
    )


def frequent_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the itemset job to mine all sets of users with at least 200 movies in common."""
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "user-sets")
    return _sized(
        itemset_jobs.frequent_sets(
            spark, "movie", ratings_path, USER_SET_SUPPORT, output_path
        ).rows,
        "user_ids",
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the tag itemsets that occur on at least 0.5% of tagged movies, with a minimum of 4."""
    tags = read_table(spark, data_dir, "movie_tags").where("tag IS NOT NULL")
    entries = tags.selectExpr("movie_id AS basket", "tag AS item")
    min_support = max(
        TAG_SET_FLOOR, ceil_fraction(baskets.count_baskets(entries), TAG_SET_SHARE)
    )
    return _sized(mining.frequent_itemsets(entries, min_support), "tag_set")


def approx_frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent movie itemsets, sampling users when the user count is large."""
    entries = user_entries(spark, data_dir)
    return _sized(
        mining.sampled_itemsets(entries, _movie_min_support(entries)), "movie_ids"
    )


def itemset_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent movie itemsets as text and return one report line per itemset size."""
    lines = materialize(layouts.itemset_lines(_mine_movie_sets(spark, data_dir)))
    writers.write_lines(lines, scratch_path(spark, "itemset-report"), spaced=True)
    return layouts.whole_lines(lines).toDF("set_size", "set_count", "report_line")


def maximal_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent movie itemsets that have no frequent proper superset."""
    return _sized(
        rules.maximal_itemsets(_mine_movie_sets(spark, data_dir)), "movie_ids"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with confidence of at least 0.5 from frequent movie itemsets."""
    entries = user_entries(spark, data_dir)
    user_count = baskets.count_baskets(entries)
    itemsets = mining.frequent_itemsets(entries, _min_support_for_users(user_count))
    return rules.association_rules(itemsets, user_count)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies each user has not rated, with the best association rule for each."""
    ratings_path = table_path(data_dir, "ratings")
    output_path = scratch_path(spark, "suggestions")
    min_support = _movie_min_support(user_entries(spark, data_dir))
    return itemset_jobs.rule_recommendations(
        spark, ratings_path, min_support, output_path
    ).rows


def apriori_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support for itemsets of three or more movies whose proper subsets are all frequent."""
    entries = user_entries(spark, data_dir)
    min_support = _movie_min_support(entries)
    candidates = mining.apriori_candidates(
        mining.frequent_itemsets(entries, min_support)
    )
    support_counts = mining.itemset_support(entries, candidates)
    return _sized(support_counts, "movie_ids").selectExpr(
        "*", f"support >= {min_support} AS is_frequent"
    )


def son_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs locally frequent in any of eight user chunks and check global support."""
    entries = user_entries(spark, data_dir)
    pairs = son.candidate_pairs(entries, _movie_min_support(entries))
    return pairs.withColumnsRenamed({"item_a": "movie_a", "item_b": "movie_b"})


def tag_list_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tagged movies by (user, tag) and count the users who rated every movie in a group."""
    tags = read_table(spark, data_dir, "movie_tags")
    return containment.tag_list_supports(user_entries(spark, data_dir), tags)


def _min_support_for_users(user_count: int) -> int:
    return max(MOVIE_SET_FLOOR, ceil_fraction(user_count, MOVIE_SET_SHARE))


def _movie_min_support(entries: DataFrame) -> int:
    return _min_support_for_users(baskets.count_baskets(entries))


def _mine_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = user_entries(spark, data_dir)
    return mining.frequent_itemsets(entries, _movie_min_support(entries))


def _sized(sets: DataFrame, items_alias: str) -> DataFrame:
    metric_cols = sets.drop("items").columns
    return sets.selectExpr(
        f"items AS {items_alias}", "size(items) AS set_size", *metric_cols
    )
