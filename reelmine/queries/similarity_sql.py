"""DuckDB reference SQL for the similarity queries."""

from reelmine.queries.inputs_sql import RATED, components


def _overlap_ctes(name: str, source: str) -> str:
    """Build CTEs defining `name`: Jaccard similarity for each ordered pair of co-rated movies."""
    return f"""
{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters FROM {source}),
{name} AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters,
           count(*) / (a.raters + b.raters - count(*)) AS jaccard
    FROM {name}_sized a JOIN {name}_sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.raters, b.raters
)"""


_COMPARED = f"{RATED}, {_overlap_ctes('compared', 'rated')}"

_SIGNATURES = """
hashes(i, factor, shift) AS (
    SELECT 1, 48271::BIGINT, 16807::BIGINT
    UNION ALL
    SELECT i + 1, factor * 48271 % 2147483647, shift * 16807 % 2147483647 FROM hashes WHERE i < 168
),
minima AS (
    SELECT movie_id, i,
           min((factor * ((user_id % 2147483647 + 2147483647) % 2147483647) + shift)
               % 2147483647) AS minimum
    FROM ratings, hashes
    GROUP BY movie_id, i
),
signatures AS (SELECT movie_id, list(minimum ORDER BY i) AS signature FROM minima GROUP BY ALL)"""


def _band_collision_ctes(band_counts: str) -> str:
    return f"""{_SIGNATURES},
layouts AS (
    SELECT band_count, 168 // band_count AS width, unnest(range(band_count))::INT AS band_no
    FROM unnest([{band_counts}]) counts(band_count)
),
bands AS (
    SELECT movie_id, band_count, band_no,
           signature[band_no * width + 1:(band_no + 1) * width] AS band_values
    FROM signatures, layouts
),
collisions AS (
    SELECT band_count, a.movie_id AS movie_a, b.movie_id AS movie_b, count(*)::INT AS bands_matched
    FROM bands a JOIN bands b USING (band_count, band_no, band_values)
    WHERE a.movie_id < b.movie_id
    GROUP BY ALL
)"""


EXACT_JACCARD_PAIRS = f"""
WITH {_COMPARED}
SELECT * FROM compared WHERE movie_a < movie_b AND jaccard >= 0.5
"""

MINHASH_SIGNATURES = f"WITH RECURSIVE {_SIGNATURES} SELECT * FROM signatures"

LSH_BUCKETS = f"""
WITH RECURSIVE {_band_collision_ctes("28")}
SELECT band_no, min(movie_id) AS first_movie, count(*) AS movie_count, band_values
FROM bands
GROUP BY band_no, band_values
HAVING count(*) >= 2
"""

LSH_CANDIDATE_PAIRS = f"""
WITH RECURSIVE {_band_collision_ctes("28")}, {_COMPARED}
SELECT movie_a, movie_b, bands_matched, coalesce(jaccard, 0) AS jaccard
FROM collisions LEFT JOIN compared USING (movie_a, movie_b)
"""

LSH_BANDING_RECALL = f"""
WITH RECURSIVE {_band_collision_ctes("21, 28, 42, 56")}, true_links AS ({EXACT_JACCARD_PAIRS})
SELECT *, found_pairs / nullif(true_pairs, 0) AS recall
FROM (
    SELECT band_count, count(bands_matched) AS candidate_pairs,
           (SELECT count(*) FROM true_links) AS true_pairs, count(jaccard) AS found_pairs
    FROM (SELECT DISTINCT band_count FROM layouts)
    LEFT JOIN collisions USING (band_count)
    LEFT JOIN true_links USING (movie_a, movie_b)
    GROUP BY band_count)
"""

NEAREST_MOVIES = f"""
WITH {_COMPARED}
SELECT movie_a AS movie_id,
       row_number() OVER (PARTITION BY movie_a ORDER BY jaccard DESC, movie_b)::INT AS place,
       movie_b AS neighbor_id, jaccard
FROM compared
QUALIFY place <= 10
"""

SIMILAR_MOVIE_GROUPS = f"""
WITH RECURSIVE {_COMPARED},
links AS (SELECT movie_a AS src, movie_b AS dst FROM compared WHERE jaccard >= 0.5),
{components("labels", "links")}
SELECT id AS movie_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
FROM labels
"""

SIMILAR_MOVIE_TAG_SUGGESTIONS = f"""
WITH {_COMPARED},
carried AS (SELECT DISTINCT movie_id, tag FROM movie_tags WHERE tag IS NOT NULL),
offered AS (
    SELECT movie_a AS movie_id, tag, count(*) AS peer_count, max(jaccard) AS best_jaccard
    FROM compared JOIN carried ON carried.movie_id = movie_b
    WHERE jaccard >= 0.5
    GROUP BY movie_a, tag
)
SELECT * FROM offered ANTI JOIN carried USING (movie_id, tag)
"""

SIMILAR_MOVIES_REFRESH = f"""
WITH {_COMPARED},
extended AS (FROM rated UNION SELECT user_id, movie_id FROM rating_feed WHERE isfinite(rating)),
{_overlap_ctes("refreshed", "extended")}
SELECT movie_a, movie_b, coalesce(compared.jaccard, 0) AS jaccard_before,
       refreshed.jaccard AS jaccard_after,
       CASE WHEN jaccard_before < 0.5 THEN 'added'
            WHEN jaccard_after < 0.5 THEN 'removed'
            ELSE 'changed' END AS outcome
FROM refreshed LEFT JOIN compared USING (movie_a, movie_b)
WHERE movie_a < movie_b
  AND greatest(jaccard_before, jaccard_after) >= 0.5
  AND jaccard_before <> jaccard_after
"""

# Ground truth for `similar_movies`, which may miss a few pairs.
TRUE_SIMILAR_MOVIES = f"SELECT movie_a, movie_b, jaccard FROM ({EXACT_JACCARD_PAIRS})"

# Ground truth for `similar_users`, which may miss a few pairs.
TRUE_SIMILAR_USERS = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM club_ratings)
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM baskets a JOIN baskets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
"""

# Ground truth for `popular_movie_overlap_estimates`.
TRUE_POPULAR_MOVIE_OVERLAPS = f"""
WITH {_COMPARED},
popular AS (
    SELECT movie_id, count(*) AS raters FROM rated
    GROUP BY movie_id ORDER BY raters DESC, movie_id LIMIT 100
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.raters AS raters_a, b.raters AS raters_b,
       coalesce(jaccard, 0) AS jaccard
FROM popular a
JOIN popular b ON a.movie_id < b.movie_id
LEFT JOIN compared ON movie_a = a.movie_id AND movie_b = b.movie_id
"""
