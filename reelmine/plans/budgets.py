"""Size limits for a single task, row or broadcast.

A budget never drops data. Work that exceeds it is split further or falls back to a join-based plan.
Each budget can be overridden through its `spark.reelmine.*` session config key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Budget:
    """A positive limit with a default that a Spark setting can override."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the effective limit for this session."""
        limit = int(spark.conf.get(self.setting, str(self.default)))
        if limit < 1:
            raise ValueError(f"{self.setting} must be positive, not {limit}")
        return limit

    def tasks_for(self, spark: SparkSession, work: float | None) -> int:
        """Return the number of tasks to split `work` into.

        Uses enough tasks to keep each within the budget, and adds more to occupy idle cores
        as long as each task gets enough work to justify its overhead.
        """
        full_tasks = (work or 0) / self.get(spark)
        parallel_tasks = min(
            spark.sparkContext.defaultParallelism, math.ceil(full_tasks * 64)
        )
        return max(1, math.ceil(full_tasks), parallel_tasks)


# Multiplications per task in a sparse matrix product.
TILE_PRODUCTS = Budget("spark.reelmine.tileProducts", 12_000_000)
# Movie pairs per task when accumulating sums over common raters.
TILE_PAIRS = Budget("spark.reelmine.tilePairs", 2_000_000)
# Rating history entries per task when correlating movies.
TILE_ENTRIES = Budget("spark.reelmine.tileEntries", 8_000_000)
# Ratings or requests of one user that are shuffled together to their movies' partitions.
HISTORY_RATINGS = Budget("spark.reelmine.historyRatings", 16_384)
# Entries of one group, or factor vectors, per block of a matrix product.
TILE_WIDTH = Budget("spark.reelmine.tileWidth", 4_096)
# Members of one set that are shuffled together as one array.
PAGE_MEMBERS = Budget("spark.reelmine.pageMembers", 512)
# Sets that may share a member before overlap searches treat it as hot and stop pairing on it.
CROWD_SIZE = Budget("spark.reelmine.crowdSize", 500)
# Hot members that one set may list in a single row; above this, all sets paginate their lists.
LISTED_CROWDS = Budget("spark.reelmine.listedCrowds", 65_536)
# Basket entries that one task converts to bitsets.
CHUNK_ENTRIES = Budget("spark.reelmine.chunkEntries", 1_000_000)
# Distinct items that one task keeps bitsets for.
CHUNK_ITEMS = Budget("spark.reelmine.chunkItems", 2_048)
# Candidate itemsets that may be broadcast to the chunks.
BROADCAST_ITEMSETS = Budget("spark.reelmine.broadcastItemsets", 100_000)
# Size of a broadcast Bloom filter, in bytes.
FILTER_BYTES = Budget("spark.reelmine.filterBytes", 1 << 26)
# Passes over the ratings, one Bloom filter each, that requested movie pairs may be split across.
FILTER_PASSES = Budget("spark.reelmine.filterPasses", 64)
# Rows of one group that a window function may sort in one task.
WINDOW_ROWS = Budget("spark.reelmine.windowRows", 1_000_000)
# Rows across many groups that one task can sort or group without spilling.
SORTED_ROWS = Budget("spark.reelmine.sortedRows", 2_000_000)
# Votes for recommended movies that one task aggregates.
VOTE_ROWS = Budget("spark.reelmine.voteRows", 2_000_000)
# Ratings per factorization block; fewer are used at high ranks.
BLOCK_RATINGS = Budget("spark.reelmine.blockRatings", 1_000_000)
# Factorization blocks assigned by hash alone; above this, a second packing pass pays off.
HASHED_BLOCKS = Budget("spark.reelmine.hashedBlocks", 16)
# Bytes that factorization iterations may shuffle before their shuffle files are cleaned up.
MESSAGE_BYTES = Budget("spark.reelmine.messageBytes", 1 << 33)
# Highest rank whose normal equations are summed in an aggregation, with one column per term.
SUMMED_RANK = Budget("spark.reelmine.summedRank", 12)
# User-movie pairs scored per task when recommending from factors.
TILE_SCORES = Budget("spark.reelmine.tileScores", 100_000_000)
# Edges of a component that one task searches in memory.
SEARCH_EDGES = Budget("spark.reelmine.searchEdges", 2_000_000)
# Search steps (roots times edges) per task.
SEARCH_STEPS = Budget("spark.reelmine.searchSteps", 200_000_000)
# Edges per block of a component that is too large for one task.
BLOCK_EDGES = Budget("spark.reelmine.blockEdges", 250_000)
# Search state entries per task (batch roots times block vertices), each holding a few numbers.
SEARCH_CELLS = Budget("spark.reelmine.searchCells", 8_000_000)
# Batches of roots that search the blocks concurrently.
CONCURRENT_SEARCHES = Budget("spark.reelmine.concurrentSearches", 4)
# Highest degree at which link prediction still generates pairs from a vertex's neighbors.
HUB_DEGREE = Budget("spark.reelmine.hubDegree", 128)
# Edges that one task merges into connected components.
MERGE_EDGES = Budget("spark.reelmine.mergeEdges", 200_000)
# Edges of a component that are packed into one row during bisection.
CLUSTER_EDGES = Budget("spark.reelmine.clusterEdges", 50_000)
# Search steps (roots times edges) per task between two edge removals of a bisection.
BISECTION_STEPS = Budget("spark.reelmine.bisectionSteps", 2_000_000)
# Backfill rows per streaming state partition.
STATE_ROWS = Budget("spark.reelmine.stateRows", 2_000_000)
# Entries of one text report line that are concatenated in one row.
LINE_ENTRIES = Budget("spark.reelmine.lineEntries", 1_000_000)
