"""DuckDB definitions of the basket and itemset queries."""

from reelmine.queries.inputs_sql import RATED


def _frequent_itemset_ctes(entries_sql: str, threshold: str) -> str:
    """Build CTEs ending in `frequent(items, support)`, extending itemsets one item at a time."""
    return f"""
WITH RECURSIVE
entries(basket, item) AS ({entries_sql}),
totals AS (SELECT count(DISTINCT basket) AS baskets, {threshold} AS threshold FROM entries),
occurrences(items, basket) AS (
    SELECT [item], basket FROM entries
    QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT threshold FROM totals)
    UNION ALL
    SELECT list_append(items, item), basket FROM occurrences JOIN entries USING (basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= (SELECT threshold FROM totals)
),
frequent AS (SELECT items, count(*) AS support FROM occurrences GROUP BY items)"""


_MOVIE_SETS = _frequent_itemset_ctes(
    "SELECT DISTINCT user_id, movie_id FROM ratings",
    "greatest(30, (baskets + 99) // 100)",
)
_USER_SETS = _frequent_itemset_ctes(
    "SELECT DISTINCT movie_id, user_id FROM ratings", "200"
)
_TAG_SETS = _frequent_itemset_ctes(
    "SELECT DISTINCT movie_id, tag FROM movie_tags WHERE tag IS NOT NULL",
    "greatest(4, (baskets + 199) // 200)",
)

USER_BASKETS = f"""
WITH {RATED}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*)::INT AS basket_size
FROM rated
GROUP BY user_id
"""

MOVIE_BASKETS = f"""
WITH {RATED},
paged AS (
    SELECT *,
           (row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1) // 1000 AS page,
           count(*) OVER (PARTITION BY movie_id) AS basket_size
    FROM rated
)
SELECT movie_id, page::INT AS page_no, list(user_id ORDER BY user_id) AS user_ids, basket_size
FROM paged
GROUP BY ALL
"""

INCIDENCE_MATRIX = f"""
WITH {RATED}
SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_idx
FROM rated
"""

FREQUENT_MOVIES = f"""{_MOVIE_SETS}
SELECT items[1] AS movie_id, support FROM frequent WHERE len(items) = 1
"""

FREQUENT_MOVIE_PAIRS = f"""
WITH {RATED},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters FROM rated)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support,
       a.raters AS support_a, b.raters AS support_b
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL
HAVING count(*) >= 20
"""

FREQUENT_MOVIE_SETS = f"""{_MOVIE_SETS}
SELECT items AS movie_ids, len(items)::INT AS set_size, support FROM frequent
"""

FREQUENT_USER_SETS = f"""{_USER_SETS}
SELECT items AS user_ids, len(items)::INT AS set_size, support FROM frequent
"""

FREQUENT_TAG_SETS = f"""{_TAG_SETS}
SELECT items AS tag_set, len(items)::INT AS set_size, support FROM frequent
"""

ITEMSET_REPORT_LINES = f"""{_MOVIE_SETS}
SELECT len(items)::INT AS set_size, count(*) AS set_count,
       string_agg('(' || array_to_string(items, ', ') || ')', ', ' ORDER BY items) AS report_line
FROM frequent
GROUP BY set_size
"""

MAXIMAL_MOVIE_SETS = f"""{_MOVIE_SETS}
SELECT items AS movie_ids, len(items)::INT AS set_size, support
FROM frequent f
WHERE NOT EXISTS (FROM frequent g WHERE g.items <> f.items AND list_has_all(g.items, f.items))
"""

ASSOCIATION_RULES = f"""{_MOVIE_SETS},
rules AS (SELECT items, support, unnest(items) AS consequent FROM frequent)
SELECT a.items AS antecedent, consequent, r.support, r.support / a.support AS confidence,
       confidence / (c.support / (SELECT baskets FROM totals)) AS lift
FROM rules r
JOIN frequent a ON a.items = [item FOR item IN r.items IF item <> consequent]
JOIN frequent c ON c.items = [consequent]
WHERE confidence >= 0.5
"""

RULE_RECOMMENDATIONS = f"""
WITH whole_baskets AS (SELECT user_id, list(movie_id) AS held FROM ratings GROUP BY user_id)
SELECT user_id, consequent AS movie_id, antecedent, support, confidence
FROM ({ASSOCIATION_RULES})
JOIN whole_baskets ON list_has_all(held, antecedent) AND NOT list_contains(held, consequent)
QUALIFY row_number() OVER (
    PARTITION BY user_id, consequent
    ORDER BY confidence DESC, support DESC, len(antecedent), antecedent) = 1
"""

APRIORI_CANDIDATES = f"""{_MOVIE_SETS},
candidates AS (
    SELECT list_sort(list_concat(f.items, single.items)) AS movie_ids
    FROM frequent f JOIN frequent single ON NOT list_has_any(f.items, single.items)
    WHERE len(f.items) >= 2 AND len(single.items) = 1
    GROUP BY movie_ids
    HAVING count(*) = len(movie_ids)
),
whole_baskets AS (SELECT list(item) AS held FROM entries GROUP BY basket HAVING count(*) >= 3)
SELECT movie_ids, len(movie_ids)::INT AS set_size, count(held) AS support,
       count(held) >= (SELECT threshold FROM totals) AS is_frequent
FROM candidates LEFT JOIN whole_baskets ON list_has_all(held, movie_ids)
GROUP BY movie_ids
"""

SON_CANDIDATE_PAIRS = f"""{_MOVIE_SETS},
chunked AS (SELECT *, (basket % 8 + 8) % 8 AS chunk FROM entries),
chunks AS (
    SELECT chunk, greatest(1, threshold * count(DISTINCT basket) // baskets) AS needed
    FROM chunked, totals
    GROUP BY chunk, threshold, baskets
),
trimmed AS (FROM chunked WHERE [item] IN (SELECT items FROM frequent)),
local_pairs AS (
    SELECT a.chunk, a.item AS movie_a, b.item AS movie_b, count(*) AS found
    FROM trimmed a JOIN trimmed b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL
)
SELECT movie_a, movie_b, (count(*) FILTER (found >= needed))::INT AS chunks_passed,
       sum(found)::BIGINT AS support, sum(found) >= (SELECT threshold FROM totals) AS is_frequent
FROM local_pairs JOIN chunks USING (chunk)
GROUP BY movie_a, movie_b
HAVING chunks_passed > 0
"""

TAG_LIST_SUPPORT = f"""
WITH {RATED},
listed AS (
    SELECT DISTINCT user_id, tag, movie_id FROM movie_tags
    WHERE user_id IS NOT NULL AND tag IS NOT NULL
),
lists AS (SELECT user_id, tag, count(*)::INT AS list_size FROM listed GROUP BY ALL),
matches AS (
    SELECT l.user_id, tag, r.user_id AS rater, count(*) AS list_size
    FROM listed l JOIN rated r USING (movie_id)
    GROUP BY ALL
)
SELECT user_id, tag, lists.list_size, count(rater) AS support
FROM lists LEFT JOIN matches USING (user_id, tag, list_size)
WHERE lists.list_size >= 2
GROUP BY ALL
"""
