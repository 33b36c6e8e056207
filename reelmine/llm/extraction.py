"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes.

The model is trained on a bounded sample. Inference runs in the task that parses the page, so each
node's score is reconciled with its ancestors' scores without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.numeric import hash_fraction
from reelmine.kernels.arrays import to_matrix
from reelmine.llm.kernels import node_features as kernel
from reelmine.llm.kernels.boosting import BoostedTrees
from reelmine.llm.kernels.lexicon import Lexicon
from reelmine.llm.kernels.node_features import Extractor
from reelmine.llm.kernels.page_layouts import labeled_pages
from reelmine.llm.text import sanitize_text, add_udf_fields
from reelmine.plans.staging import materialize, materialize_counted, scratch_scope

# Fraction of main text above which an element counts as an article rather than its wrapper.
_STORY_SHARE = 0.7


def build_training_pages(
    pages: DataFrame,
    sample_pages: int = 100,
    words_per_page: int = 500,
    layouts: int = 5_000,
    seed: int = 0,
) -> DataFrame:
    """Build an `html` training set from unlabeled pages.

    The result contains a sample of at most `sample_pages` full pages, whose labels can be inferred
    where they use clear semantic markup. It also contains `layouts` synthetic pages, filled with up
    to `words_per_page` words from each sampled page.
    """
    spark = pages.sparkSession
    html_df = pages.select(sanitize_text("html").alias("html")).withColumn(
        "draw", hash_fraction("html")
    )
    sample = materialize(
        html_df.where(F.col("draw") < 2 * sample_pages / max(pages.count(), 1))
        .orderBy("draw")
        .limit(sample_pages)
        .select("html")
    )
    prose = sample.mapInArrow(
        partial(kernel.prose_samples, per_page=words_per_page), "text string"
    )
    words = " ".join(sorted(row.text for row in prose.collect())).split()
    page_ids = spark.range(
        seed * layouts, (seed + 1) * layouts, numPartitions=layouts // 1_000 + 1
    )
    synthetic_pages = page_ids.mapInArrow(
        partial(labeled_pages, words=words), "html string"
    )
    return sample.union(materialize(synthetic_pages))


def fit_extractor(
    pages: DataFrame,
    max_nodes: int = 150_000,
    trees: int = 150,
    depth: int = 6,
    seed: int = 0,
) -> Extractor:
    """Train an extractor on a sample of at most `max_nodes` nodes from labeled pages.

    A page is labeled if its `html` has `data-label="main"` and `"other"` attributes, or if its
    headline is inside its only `article`. Other pages are skipped. The attribute token lexicon is
    fitted first, on up to `max_nodes` named elements, followed by the trees.
    """
    html_df = pages.select(sanitize_text("html").alias("html"))

    def sample_nodes(featurize: Callable, schema: str) -> pa.Table:
        features_df = html_df.mapInArrow(
            featurize, f"{schema}, main_share double, draw double"
        )
        with scratch_scope(pages.sparkSession):
            nodes, count = materialize_counted(features_df)
            sampled_nodes = nodes.where(F.col("draw") * count < max_nodes).toArrow()
        return sampled_nodes.sort_by("draw")[:max_nodes]

    named_nodes = sample_nodes(kernel.labeled_names, "tokens array<string>")
    shares = named_nodes["main_share"].to_numpy()
    lexicon = Lexicon.fit(
        named_nodes["tokens"].combine_chunks(), shares > 0, shares > _STORY_SHARE
    )
    sample = sample_nodes(
        partial(kernel.labeled_nodes, lexicon=lexicon), "features array<float>"
    )
    if not len(sample):
        raise ValueError("none of the pages tells its main text")
    features = to_matrix(sample["features"]).T.copy()
    labels = sample["main_share"].to_numpy() > 0
    return Extractor(lexicon, BoostedTrees.fit(features, labels, trees, depth, seed))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add the main `text` of each full `html` page, and its length in code points as `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. Scripts, styles, form controls and hidden elements are always excluded; the
    model classifies the rest. A page that is null, empty or has no main text gets an empty string.
    All rows and other columns are preserved; existing `text` and `n_chars` columns are overwritten.
    Each page must fit in one worker's memory. Empty input returns no rows.
    """

    @F.arrow_udf("text string")
    def extract(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel.extract_main_texts(html_batches, extractor)

    extracted = add_udf_fields(pages, extract, sanitize_text("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
