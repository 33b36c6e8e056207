"""Per-task, per-row and per-broadcast size limits for the corpus operators.

Data that exceeds a budget is split further, never dropped.
"""

from reelmine.plans.budgets import Budget

# One-byte counters in the broadcast table used to order tokens by rarity.
RARITY_COUNTERS = Budget("spark.reelmine.llm.rarityCounters", 1 << 22)
# Entries of a token's posting list compared pairwise in one task.
LIST_ENTRIES = Budget("spark.reelmine.llm.listEntries", 1_024)
# Line index entries sorted at a time in one task.
BUCKET_ENTRIES = Budget("spark.reelmine.llm.bucketEntries", 100_000)
# Similar documents, and their shingles, shuffled together as one bundle.
BUNDLE_SETS = Budget("spark.reelmine.llm.bundleSets", 256)
BUNDLE_SHINGLES = Budget("spark.reelmine.llm.bundleShingles", 250_000)
# Conversation turns rendered per output row.
PART_TURNS = Budget("spark.reelmine.llm.partTurns", 1_024)
# Vectors per k-d tree, and queries per batch run against it.
TREE_VECTORS = Budget("spark.reelmine.llm.treeVectors", 16_384)
BLOCK_QUERIES = Budget("spark.reelmine.llm.blockQueries", 4_096)
# Text bytes and documents per shard of an inverted index or document-term matrix.
SHARD_BYTES = Budget("spark.reelmine.llm.shardBytes", 1 << 24)
SHARD_DOCUMENTS = Budget("spark.reelmine.llm.shardDocuments", 16_384)
# Search items whose accumulators for one shard are shuffled together.
BUNDLE_ITEMS = Budget("spark.reelmine.llm.bundleItems", 256)
# Words from the shard vocabularies that are assigned ids in one task.
BUCKET_WORDS = Budget("spark.reelmine.llm.bucketWords", 1_000_000)
# Maximum bytes of labeled text whose bigrams are aggregated in one task.
BUCKET_TEXT = Budget("spark.reelmine.llm.bucketText", 1 << 23)
# Language model entries to broadcast; less frequent entries are looked up with a join.
MODEL_ENTRIES = Budget("spark.reelmine.llm.modelEntries", 2_000_000)
