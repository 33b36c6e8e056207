"""Movie similarity search job."""

from pyspark.sql import SparkSession

from reelmine.jobs.result import JobResult
from reelmine.operators.similarity import matching
from reelmine.operators.similarity.copies import DistinctSets
from reelmine.operators.similarity.overlap import movie_audiences
from reelmine.plans.staging import materialize_counted
from reelmine.sources import readers, writers


def similar_movies(
    spark: SparkSession,
    ratings: str,
    output: str,
    threshold: float = matching.THRESHOLD,
    minhash: bool = False,
) -> JobResult:
    """Write the pairs of movies with similar audiences as `a, b, jaccard` lines.

    The default search is exact, and its cost is quadratic in each user's rating count. For high
    counts, `minhash` is cheaper but can miss a few pairs. Reported similarities are always exact.
    """
    movies = DistinctSets.of(movie_audiences(readers.read_pairs(spark, ratings)))
    find_pairs = matching.lsh_pairs if minhash else matching.exact_pairs
    pairs, pair_count = materialize_counted(
        find_pairs(movies, threshold).selectExpr(
            "set_a AS movie_a", "set_b AS movie_b", "jaccard"
        )
    )
    writers.write_scored_pairs(pairs, output, "similarity")
    return JobResult(pairs, [f"Similar pairs: {pair_count}"])
