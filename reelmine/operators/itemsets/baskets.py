"""Basket and sparse matrix representations of user-movie pairs.

The itemset operators work on *entries*: `basket, item` rows, which may contain duplicates.
Unlike an array column, this long format supports baskets of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.history import PAIR_KEY
from reelmine.plans.joins import skew_safe_join
from reelmine.plans.ordering import with_row_number, sorted_pages
from reelmine.plans.staging import materialize

# Maps each orientation to its (basket column, item column).
ORIENTATIONS = {"user": ("user_id", "movie_id"), "movie": ("movie_id", "user_id")}


def basket_entries(pairs: DataFrame, orientation: str) -> DataFrame:
    """Return entries with one basket of movies per `user`, or one basket of users per `movie`."""
    basket_col, item_col = ORIENTATIONS[orientation]
    return pairs.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")


def count_baskets(entries: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return entries.select("basket").distinct().count()


def whole_baskets(entries: DataFrame) -> DataFrame:
    """Return `basket, items, basket_size`, with items deduplicated and sorted in ascending order.

    Each basket is collected into one row; use `paged_baskets` if it may be too large for that.
    """
    return (
        entries.groupBy("basket")
        .agg(F.expr("sort_array(collect_set(item)) AS items"))
        .withColumn("basket_size", F.size("items"))
    )


def paged_baskets(entries: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each basket's sorted, distinct items as `basket, page_no, items, basket_size`."""
    pages = sorted_pages(materialize(entries.distinct()), "basket", "item", page_size)
    return pages.toDF("basket", "page_no", "items", "basket_size")


def incidence_matrix(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs with zero-based `user_idx` and `movie_idx` assigned in id order."""
    cells = pairs.select(*PAIR_KEY).distinct()
    for id_col, index_col in (("user_id", "user_idx"), ("movie_id", "movie_idx")):
        positions = with_row_number(
            pairs.select(id_col).distinct(), [id_col], "position"
        )
        cells = skew_safe_join(
            cells, positions.selectExpr(id_col, f"position - 1 AS {index_col}"), id_col
        )
    return cells.select(*PAIR_KEY, "user_idx", "movie_idx")
