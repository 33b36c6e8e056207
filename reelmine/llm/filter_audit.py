"""An audit of how document filters overlap and what each removes under every possible ordering.

Each document is evaluated once. Documents that fail the same filters behave identically under any
ordering, so they are grouped, and the metrics for all orderings are derived from the group counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.term_matrix import TermMatrix
from reelmine.plans.joins import skew_safe_join

# The report has one row per step of each ordering: 4,320 rows per part at this limit.
MAX_FILTERS = 6


@dataclass(frozen=True)
class QualityFilters:
    """Five quality filters, each identified by a letter. A document fails

    * A if it has fewer than `min_words` words,
    * B if less than `min_distinct_percent` of its words are distinct,
    * C if more than `max_capital_percent` of its code points are uppercase A to Z,
    * D if it contains a match for the `forbidden` regex,
    * E if it duplicates the text of a document with a smaller id, even one that is filtered out.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    forbidden: str = "[#$%&*|]"

    LETTERS = "ABCDE"

    def apply(self, docs: DataFrame, part: Column | str = "source") -> DataFrame:
        """Evaluate the filters and return `doc_id, part, n_words, n_distinct, failed` for each row.

        `failed` lists the letters of the failed filters. A and B use the rows of the corpus's
        `TermMatrix`. A null text or part is treated as an empty string. Rows that share an id are
        evaluated separately and are not duplicates of each other; rows with a null id are excluded
        from duplicate detection. Texts are compared by SHA-256. Each text must fit in one worker's
        memory. Other columns are ignored. Empty input returns no rows.
        """
        text = F.coalesce("text", F.lit(""))
        uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
        length = F.length(text).cast("bigint")
        part = F.col(part) if isinstance(part, str) else part
        matrix = TermMatrix.of(
            docs,
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            (100 * uppercase_count > self.max_capital_percent * length).alias(
                "is_loud"
            ),
            text.rlike(self.forbidden).alias("has_forbidden"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
        duplicate_groups = (
            matrix.rows.groupBy("document.digest")
            .agg(
                F.min("document.doc_id").alias("first_id"), F.count("*").alias("copies")
            )
            .where("copies > 1")
        )
        doc_stats = matrix.row_sizes().select("document.*", "n_words", "n_distinct")
        predicates = (
            f"n_words < {self.min_words}",
            f"100 * n_distinct < {self.min_distinct_percent} * n_words",
            "is_loud",
            "has_forbidden",
            "first_id < doc_id",
        )
        letter_exprs = (
            f"if({pred}, '{name}', '')" for name, pred in zip(self.LETTERS, predicates)
        )
        return skew_safe_join(doc_stats, duplicate_groups, "digest", "left").selectExpr(
            "doc_id",
            "part",
            "n_words",
            "n_distinct",
            f"concat({', '.join(letter_exprs)}) AS failed",
        )


def audit_filter_orders(
    results: DataFrame,
    letters: str = QualityFilters.LETTERS,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute document counts per `part` for every `step` of every `filter_order`.

    `results` has one row per document, with the `letters` of its failed filters in `failed`; null
    means no failures. The output includes zero counts and has these metrics:

    * `kept`: documents remaining after this step,
    * `removed`: documents removed at this step,
    * `redundant`: documents that fail this step's filter but were removed earlier,
    * `unique_fails`: documents that fail only this step's filter,
    * one column per entry in `losses`: documents removed at this step that meet its condition,
    * `shapley`: documents removed by this step's filter, summed over all orderings. Dividing by the
      number of orderings gives the filter's Shapley value, its average marginal contribution.

    Duplicate rows are counted separately. Empty input returns no rows.
    """
    if not (letters.isalnum() and len(set(letters)) == len(letters) <= MAX_FILTERS):
        raise ValueError(
            f"name up to {MAX_FILTERS} filters by one letter each, not {letters!r}"
        )
    losses = losses or {}
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    mask = " + ".join(
        f"if(contains(failed, '{letter}'), {bits[letter]}, 0)" for letter in letters
    )
    counts = F.array(F.count("*"), *map(F.count_if, losses.values()))
    outcomes = (
        results.groupBy("part", F.expr(f"{mask} AS fails"))
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(F.expr("collect_list(struct(fails, counts)) AS outcomes"))
    )
    steps = ", ".join(
        f"('{''.join(order)}', {i + 1}, {bits[letter]}, {sum(map(bits.get, order[:i]))})"
        for order in permutations(letters)
        for i, letter in enumerate(order)
    )

    def sum_if(name: str, condition: str, value: str = "each.counts[0]") -> str:
        increment = f"if({condition}, {value}, 0L)"
        return f"aggregate(outcomes, 0L, (sum, each) -> sum + {increment}) AS `{name}`"

    fails_current = "each.fails & own > 0"
    fails_earlier = "each.fails & earlier > 0"
    removed_at_step = f"{fails_current} AND NOT {fails_earlier}"
    # Among the filters that a document fails, each comes first in the same number of orderings.
    orders_per_filter = f"{math.factorial(len(letters))} DIV bit_count(each.fails)"
    return outcomes.selectExpr(
        "*", f"inline(array({steps})) AS (filter_order, step, own, earlier)"
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        sum_if("kept", f"NOT ({fails_current} OR {fails_earlier})"),
        sum_if("removed", removed_at_step),
        sum_if("redundant", f"{fails_current} AND {fails_earlier}"),
        sum_if("unique_fails", "each.fails = own"),
        *[
            sum_if(name, removed_at_step, f"each.counts[{i}]")
            for i, name in enumerate(losses, 1)
        ],
        sum_if("shapley", fails_current, f"each.counts[0] * ({orders_per_filter})"),
    )
