"""Mining of movie ratings on Spark: averages, itemsets, prediction, similarity and communities."""

__version__ = "0.1.0"
