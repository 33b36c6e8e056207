"""DuckDB reference SQL for the prediction queries that do not depend on a trained model."""

from reelmine.queries.inputs_sql import CURRENT_RATINGS, ERROR_METRICS, MERGED

_SPLIT = f"""{CURRENT_RATINGS},
pairs AS (SELECT DISTINCT user_id, movie_id FROM test_pairs),
train AS (FROM current_ratings ANTI JOIN pairs USING (user_id, movie_id)),
truth AS (FROM current_ratings SEMI JOIN pairs USING (user_id, movie_id))"""

_MEANS = """
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY movie_id),
means AS (
    SELECT *, (SELECT avg(rating) FROM train) AS global_mean
    FROM pairs LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)
)"""

_WEIGHTS = """
weights AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id,
           if(min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating),
              0, round(corr(a.rating, b.rating), 9) + 0) AS weight,
           count(*) AS common_raters
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)"""

# Requires the `train` and `pairs` CTEs. The final CTE is `scores`.
ITEM_CF_STEPS = f"""{_WEIGHTS},
neighbors AS (
    SELECT p.user_id, p.movie_id, neighbor_id,
           row_number() OVER (
               PARTITION BY p.user_id, p.movie_id ORDER BY weight DESC, neighbor_id)::INT AS place,
           weight, t.rating AS neighbor_rating
    FROM pairs p
    JOIN train t ON t.user_id = p.user_id
    JOIN weights w ON w.movie_id = p.movie_id AND w.neighbor_id = t.movie_id
    QUALIFY place <= 45 * count(*) OVER (PARTITION BY p.user_id, p.movie_id) // 100
),
scores AS (
    SELECT user_id, movie_id, count(units) AS neighbor_count,
           CASE WHEN NOT bool_or(units <> 0) THEN NULL
                WHEN sum(units) = 0 THEN 0
                ELSE sum(units * neighbor_rating) / sum(units) END AS prediction
    FROM pairs
    LEFT JOIN (SELECT *, round(weight * 1e9) AS units FROM neighbors) USING (user_id, movie_id)
    GROUP BY user_id, movie_id
)"""

HOLDOUT_SPLIT = """
SELECT user_id, movie_id, rating,
       if((user_id, movie_id) IN (SELECT (user_id, movie_id) FROM test_pairs),
          'test', 'train') AS side
FROM ratings
"""

MEAN_BASELINE_ERRORS = f"""
WITH {_SPLIT}, {_MEANS},
predictions AS (
    SELECT rating, unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor,
           unnest([global_mean, coalesce(movie_mean, global_mean),
                   coalesce(user_mean, global_mean)]) AS prediction
    FROM truth JOIN means USING (user_id, movie_id)
)
SELECT predictor, {ERROR_METRICS}
FROM (VALUES ('global_mean'), ('movie_mean'), ('user_mean')) names(predictor)
LEFT JOIN predictions USING (predictor)
GROUP BY predictor
"""

OUTLIER_IMPUTATION = f"""
WITH {_SPLIT}, {_MEANS}
SELECT *,
       CASE WHEN raw_score IS NULL THEN 'cold'
            WHEN raw_score BETWEEN 0 AND 5 THEN 'valid'
            ELSE 'outlier' END AS outcome,
       if(outcome = 'valid', raw_score, avg(raw_score) OVER (PARTITION BY user_id)) AS prediction
FROM (
    SELECT user_id, movie_id, round(user_mean + movie_mean - global_mean, 9) AS raw_score
    FROM means)
"""

ITEM_PEARSON_WEIGHTS = f"""
WITH {_SPLIT}, {_WEIGHTS}
SELECT * FROM weights SEMI JOIN pairs USING (movie_id)
"""

ITEM_CF_NEIGHBORS = f"WITH {_SPLIT}, {ITEM_CF_STEPS} SELECT * FROM neighbors"

ITEM_CF_RAW_SCORES = f"WITH {_SPLIT}, {ITEM_CF_STEPS} SELECT * FROM scores"

ITEM_CF_UNSCORED_PAIRS = f"""
WITH {_SPLIT}, {ITEM_CF_STEPS}
SELECT user_id, movie_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM train) THEN 'cold_user'
            WHEN movie_id NOT IN (SELECT movie_id FROM train) THEN 'cold_movie'
            WHEN neighbor_count = 0 THEN 'few_neighbors'
            ELSE 'zero_weights' END AS reason
FROM scores
WHERE prediction IS NULL
"""

ITEM_CF_HOLDOUT_PREDICTIONS = f"""
WITH {_SPLIT}, {ITEM_CF_STEPS},
filled AS (SELECT *, avg(prediction) OVER (PARTITION BY user_id) AS fallback FROM scores)
SELECT user_id, movie_id, rating, coalesce(filled.prediction, fallback) AS prediction,
       filled.prediction IS NULL AS imputed
FROM filled JOIN truth USING (user_id, movie_id)
WHERE fallback IS NOT NULL
"""

ITEM_CF_ERROR_REPORT = f"SELECT {ERROR_METRICS} FROM ({ITEM_CF_HOLDOUT_PREDICTIONS})"

ITEM_CF_RECOMMENDATIONS = f"""
WITH {CURRENT_RATINGS}, train AS (FROM current_ratings), {_WEIGHTS},
neighbors AS (
    FROM weights
    WHERE weight > 0 AND common_raters >= 5
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, neighbor_id) <= 20
),
votes AS (
    SELECT user_id, neighbor_id AS movie_id, sum(round(weight * 1e9) * rating) AS units
    FROM train JOIN neighbors USING (movie_id)
    GROUP BY user_id, neighbor_id
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(units / 1000) DESC, movie_id)::INT AS place,
       movie_id, units / 1e9 AS score
FROM votes ANTI JOIN train USING (user_id, movie_id)
QUALIFY place <= 10
"""

ITEM_WEIGHTS_REFRESH = f"""
WITH {MERGED},
states AS (
    SELECT 'before' AS state, user_id, movie_id, rating FROM current_ratings
    UNION ALL
    SELECT 'after', user_id, movie_id, rating FROM merged
),
matches AS (
    SELECT state, a.movie_id AS movie_a, b.movie_id AS movie_b, user_id, a.rating x, b.rating y
    FROM states a JOIN states b USING (state, user_id)
    WHERE a.movie_id < b.movie_id
),
affected AS (
    SELECT DISTINCT movie_a, movie_b FROM matches
    GROUP BY movie_a, movie_b, user_id, x, y
    HAVING count(*) = 1
),
weights AS (
    SELECT state, movie_a, movie_b, count(*) AS raters,
           if(min(x) = max(x) OR min(y) = max(y), 0, round(corr(x, y), 9) + 0) AS weight
    FROM matches SEMI JOIN affected USING (movie_a, movie_b)
    GROUP BY ALL
)
SELECT movie_a, movie_b,
       max(if(state = 'before', raters, 0)) AS raters_before,
       max(weight) FILTER (state = 'before') AS weight_before,
       max(if(state = 'after', raters, 0)) AS raters_after,
       max(weight) FILTER (state = 'after') AS weight_after
FROM weights
GROUP BY ALL
"""

ITEM_CF_REFRESHED_SCORES = f"""
WITH {MERGED},
train AS (FROM merged),
pairs AS (SELECT DISTINCT user_id, movie_id FROM test_pairs),
{ITEM_CF_STEPS}
SELECT * FROM scores
"""
