"""DuckDB reference SQL for the loading queries."""

from reelmine.queries.inputs_sql import (
    CURRENT_RATINGS,
    ID_PATTERN,
    MERGED,
    RATING_PATTERN,
    split_lines,
)

INGEST_RATING_FILES = f"""
SELECT line_id,
       CASE WHEN len(fields) < 3 THEN 'short'
            WHEN NOT (trimmed[1] SIMILAR TO {ID_PATTERN} AND trimmed[2] SIMILAR TO {ID_PATTERN}) THEN 'bad_id'
            WHEN trimmed[3] NOT SIMILAR TO {RATING_PATTERN} THEN 'bad_rating'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', try_cast(trimmed[1] AS BIGINT), NULL) AS user_id,
       if(outcome = 'ok', try_cast(trimmed[2] AS BIGINT), NULL) AS movie_id,
       if(outcome = 'ok', try_cast(trimmed[3] AS DOUBLE), NULL) AS rating
FROM {split_lines("rating_lines")}
WHERE trimmed[1] <> 'userId'
"""

INGEST_TAG_FILES = f"""
WITH records AS (
    SELECT *, array_to_string(fields[3:], ',') AS rest, '(?s)"((?:[^"]|"")*)"(,.*)?' AS quoted
    FROM {split_lines("tag_lines")}
    WHERE NOT starts_with(line, 'userId,')
)
SELECT line_id,
       CASE WHEN len(fields) < 3 THEN 'short'
            WHEN trimmed[2] NOT SIMILAR TO {ID_PATTERN} THEN 'bad_id'
            WHEN starts_with(rest, '"') AND NOT regexp_full_match(rest, quoted) THEN 'bad_quote'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', try_cast(trimmed[2] AS BIGINT), NULL) AS movie_id,
       CASE WHEN outcome <> 'ok' THEN NULL
            WHEN starts_with(rest, '"') THEN replace(regexp_extract(rest, quoted, 1), '""', '"')
            ELSE fields[3] END AS tag
FROM records
"""

_NAMED_PAIRS = f"""
    SELECT try_cast(trimmed[1] AS BIGINT) AS user_id, try_cast(trimmed[2] AS BIGINT) AS movie_id
    WHERE trimmed[1] SIMILAR TO {ID_PATTERN} AND trimmed[2] SIMILAR TO {ID_PATTERN}"""

INGEST_TEST_PAIR_FILES = f"""
WITH listed AS (FROM {split_lines("pair_lines")} {_NAMED_PAIRS}),
known AS (FROM {split_lines("rating_lines")} {_NAMED_PAIRS})
SELECT user_id, movie_id, count(*) AS times_listed,
       (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM known) AS in_ratings
FROM listed
GROUP BY user_id, movie_id
"""

EXPORT_RATINGS_CSV = f"""
WITH {CURRENT_RATINGS}
SELECT user_id, movie_id, rating, date_trunc('second', rated_at) AS rated_at FROM current_ratings
"""

EXPORT_TAGS_CSV = """
SELECT user_id, movie_id, tag, floor(epoch(tagged_at))::BIGINT AS epoch_seconds FROM movie_tags
"""

RATINGS_AUDIT = """
SELECT 'rows' AS finding, count(*) AS n FROM ratings
UNION ALL
SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL
SELECT 'off_scale', count(*) FROM ratings
WHERE isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL
SELECT 'missing_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL
SELECT 'repeated_rows', (SELECT count(*) FROM ratings) - count(*)
FROM (SELECT DISTINCT * FROM ratings)
UNION ALL
SELECT 'conflicting_pairs', count(*) FROM (
    SELECT user_id FROM ratings WHERE isfinite(rating)
    GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)
UNION ALL
SELECT 'tags_on_unrated_movies', count(*) FROM movie_tags ANTI JOIN ratings USING (movie_id)
UNION ALL
SELECT 'repeated_test_pairs', (SELECT count(*) FROM test_pairs) - count(*)
FROM (SELECT DISTINCT * FROM test_pairs)
UNION ALL
SELECT 'unrated_test_pairs', count(*) FROM (
    SELECT user_id, movie_id FROM test_pairs
    EXCEPT
    SELECT user_id, movie_id FROM ratings WHERE isfinite(rating))
"""

RATINGS_UPSERT = f"WITH {MERGED} SELECT * FROM merged"

MOVIE_MEANS_REFRESH = f"""
WITH {MERGED}
SELECT movie_id,
       (SELECT count(*) FROM current_ratings r WHERE r.movie_id = f.movie_id) AS count_before,
       (SELECT avg(rating) FROM current_ratings r WHERE r.movie_id = f.movie_id) AS avg_before,
       (SELECT count(*) FROM merged r WHERE r.movie_id = f.movie_id) AS count_after,
       (SELECT avg(rating) FROM merged r WHERE r.movie_id = f.movie_id) AS avg_after
FROM (SELECT DISTINCT movie_id FROM rating_feed) f
"""
