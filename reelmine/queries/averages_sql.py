"""DuckDB definitions of the mean rating queries."""

from reelmine.queries.inputs_sql import ID_PATTERN, RATING_PATTERN, split_lines

_PARSED_RATINGS = f"""
parsed_ratings AS (
    SELECT try_cast(trimmed[2] AS BIGINT) AS movie_id, try_cast(trimmed[3] AS DOUBLE) AS rating
    FROM {split_lines("rating_lines")}
    WHERE trimmed[2] SIMILAR TO {ID_PATTERN} AND trimmed[3] SIMILAR TO {RATING_PATTERN}
)"""

MOVIE_MEANS_FROM_CSV = f"""
WITH {_PARSED_RATINGS}
SELECT movie_id, avg(rating) AS rating_avg, count(*) AS rating_count
FROM parsed_ratings
GROUP BY movie_id
"""

TAG_MEANS_FROM_CSV = f"""
WITH {_PARSED_RATINGS},
parsed_tags AS (
    SELECT try_cast(trimmed[2] AS BIGINT) AS movie_id,
           regexp_replace(fields[3], '[^[:ascii:]]', '?', 'g') AS tag
    FROM {split_lines("tag_lines")}
    WHERE trimmed[2] SIMILAR TO {ID_PATTERN} AND len(fields) >= 3
)
SELECT tag, avg(rating) AS rating_avg
FROM parsed_tags JOIN parsed_ratings USING (movie_id)
GROUP BY tag
"""

MOVIE_MEAN_RATING = """
SELECT movie_id, avg(rating) AS rating_avg, count(*) AS rating_count
FROM ratings
WHERE isfinite(rating)
GROUP BY movie_id
"""

TAG_MEAN_RATING = """
SELECT tag, avg(rating) AS rating_avg, count(*) AS pairing_count
FROM movie_tags JOIN ratings USING (movie_id)
WHERE tag IS NOT NULL AND isfinite(rating)
GROUP BY tag
"""

NORMALIZED_TAG_MEAN_RATING = r"""
WITH normalized AS (
    SELECT DISTINCT movie_id, lower(trim(regexp_replace(tag, '[ \t\r\n]+', ' ', 'g'), ' ')) AS tag
    FROM movie_tags
)
SELECT tag, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count,
       avg(rating) AS rating_avg
FROM normalized JOIN ratings USING (movie_id)
WHERE tag <> '' AND isfinite(rating)
GROUP BY tag
"""

TOP_MOVIES_PER_TAG = f"""
SELECT tag,
       row_number() OVER (
           PARTITION BY tag ORDER BY round(rating_avg, 9) DESC, movie_id)::INT AS place,
       movie_id, rating_avg, rating_count
FROM (SELECT DISTINCT movie_id, tag FROM movie_tags WHERE tag IS NOT NULL)
JOIN ({MOVIE_MEAN_RATING}) USING (movie_id)
WHERE rating_count >= 10
QUALIFY place <= 10
"""

UNRATED_MOVIE_TAG_SCORES = f"""
SELECT movie_id, count(rating_avg) AS tag_count, avg(rating_avg) AS estimate
FROM (SELECT DISTINCT movie_id, tag FROM movie_tags) LEFT JOIN ({TAG_MEAN_RATING}) USING (tag)
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE isfinite(rating))
GROUP BY movie_id
"""

# Exact reference values for `approx_tag_audience`.
TRUE_TAG_AUDIENCE = """
SELECT tag, count(DISTINCT movie_id) AS movie_count, count(DISTINCT user_id) AS audience
FROM (SELECT DISTINCT movie_id, tag FROM movie_tags) JOIN ratings USING (movie_id)
WHERE tag IS NOT NULL AND isfinite(rating)
GROUP BY tag
"""
