"""DuckDB reference SQL for the streaming jobs' final results, which are independent of batching."""

from reelmine.queries.inputs_sql import CURRENT_RATINGS, DECIDING_EVENTS, ERROR_METRICS
from reelmine.queries.prediction_sql import ITEM_CF_STEPS

_EVENTS = "rated_events AS (SELECT DISTINCT * FROM rating_feed WHERE isfinite(rating))"

STREAM_MOVIE_MEANS = f"""
WITH {_EVENTS}
SELECT movie_id, avg(rating) AS rating_avg, count(*) AS rating_count
FROM rated_events
GROUP BY movie_id
"""

STREAM_TAG_MEANS = f"""
WITH {_EVENTS}
SELECT tag, avg(rating) AS rating_avg, count(*) AS pairing_count
FROM rated_events JOIN movie_tags USING (movie_id)
WHERE tag IS NOT NULL
GROUP BY tag
"""

STREAM_CURRENT_RATINGS = f"""
WITH {DECIDING_EVENTS}
SELECT user_id, movie_id, event_id, rating, rated_at FROM deciding_events WHERE isfinite(rating)
"""

STREAM_WEEKLY_TOP_MOVIES = f"""
WITH {_EVENTS},
counted AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(rated_at)))::DATE AS week_start, movie_id,
           count(DISTINCT user_id) AS rater_count
    FROM rated_events
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY rater_count DESC, movie_id)::INT AS place,
       movie_id, rater_count
FROM counted
QUALIFY place <= 10
"""

STREAM_FREQUENT_PAIRS = f"""
WITH {_EVENTS}, rated AS (SELECT DISTINCT user_id, movie_id FROM rated_events)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL
HAVING count(*) >= 5
"""

STREAM_CORATING_EDGES = """
WITH firsts AS (
    SELECT user_id, movie_id, min(rated_at) AS since
    FROM club_ratings
    WHERE rated_at IS NOT NULL
    GROUP BY ALL
)
SELECT a.user_id AS src, b.user_id AS dst,
       list_sort(list(greatest(a.since, b.since)))[3] AS linked_at
FROM firsts a JOIN firsts b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
HAVING count(*) >= 3
"""

STREAM_ITEM_CF_SCORES = f"""
WITH {CURRENT_RATINGS},
train AS (FROM current_ratings),
pairs AS (SELECT DISTINCT user_id, movie_id FROM test_pairs),
{ITEM_CF_STEPS}
SELECT * FROM scores
"""

STREAM_PREDICTION_ERRORS = f"""
WITH {_EVENTS},
means AS (
    SELECT movie_id, avg(rating) AS prediction FROM ratings WHERE isfinite(rating) GROUP BY ALL
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(*) FILTER (prediction IS NULL) AS cold_count, {ERROR_METRICS}
FROM rated_events LEFT JOIN means USING (movie_id)
GROUP BY received_day
"""
