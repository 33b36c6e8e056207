"""DuckDB SQL fragments shared by the query definitions."""

ID_PATTERN = "'[0-9]{1,18}'"
RATING_PATTERN = "'-?[0-9]{1,18}([.][0-9]+)?'"

CURRENT_RATINGS = """
current_ratings AS (
    SELECT * FROM ratings
    WHERE isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

DECIDING_EVENTS = """
deciding_events AS (
    SELECT * FROM rating_feed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""

MERGED = f"""{CURRENT_RATINGS}, {DECIDING_EVENTS},
applied AS (
    SELECT e.user_id, e.movie_id, e.rating, e.rated_at,
           if(s.rating IS NULL, 'inserted', 'updated') AS origin
    FROM deciding_events e LEFT JOIN current_ratings s USING (user_id, movie_id)
    WHERE NOT coalesce(s.rated_at > e.rated_at, false)
),
merged AS (
    SELECT *, 'kept' AS origin FROM current_ratings ANTI JOIN applied USING (user_id, movie_id)
    UNION ALL
    SELECT * FROM applied WHERE isfinite(rating)
)"""

RATED = "rated AS (SELECT DISTINCT user_id, movie_id FROM ratings)"

ERROR_METRICS = """
    count(*) FILTER (floor(round(abs(rating - prediction), 6)) = 0) AS n_0,
    count(*) FILTER (floor(round(abs(rating - prediction), 6)) = 1) AS n_1,
    count(*) FILTER (floor(round(abs(rating - prediction), 6)) = 2) AS n_2,
    count(*) FILTER (floor(round(abs(rating - prediction), 6)) = 3) AS n_3,
    count(*) FILTER (round(abs(rating - prediction), 6) >= 4) AS n_4,
    sqrt(avg((rating - prediction) ** 2)) AS rmse"""


def split_lines(table: str) -> str:
    """Build a subquery that splits each `line` on commas into raw `fields` and `trimmed` fields."""
    return rf"""(
    SELECT line_id,
           regexp_replace(raw_line, '\r\z', '') AS line,
           string_split(line, ',') AS fields,
           [trim(field, ' ' || chr(9)) FOR field IN string_split(line, ',')] AS trimmed
    FROM {table})"""


def components(name: str, edges: str) -> str:
    """Build recursive connected-component CTEs from `src, dst` edges to `name(id, component)`."""
    return f"""
{name}_arcs AS (SELECT src, dst FROM {edges} UNION ALL SELECT dst, src FROM {edges}),
{name}_reach(id, origin) AS (
    SELECT src, src FROM {name}_arcs
    UNION
    SELECT dst, origin FROM {name}_reach JOIN {name}_arcs ON src = id WHERE origin < dst
),
{name} AS (SELECT id, min(origin) AS component FROM {name}_reach GROUP BY id)"""
