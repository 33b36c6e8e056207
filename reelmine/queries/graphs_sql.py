"""DuckDB definitions of the graph queries."""

from reelmine.queries.inputs_sql import components

_GRAPH_OF = """
WITH RECURSIVE
rated AS (SELECT DISTINCT user_id, movie_id FROM {ratings}),
users AS (SELECT DISTINCT user_id AS id FROM {ratings}),
edges AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS shared_movies
    FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
arcs(id, neighbor) AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id)"""
_GRAPH = _GRAPH_OF.format(ratings="club_ratings")
_CINEMA_GRAPH = _GRAPH_OF.format(ratings="cinema_ratings")

# Each BFS step retains a root's current and previous frontiers so that neither is revisited.
_SEARCHED = f"""{_GRAPH},
waves(root, id, depth, paths, step) AS (
    SELECT id, id, 0, 1::DOUBLE, 0 FROM degrees
    UNION ALL
    SELECT root, id, min(depth), sum(paths), step + 1
    FROM (
        SELECT root, step, paths, unnest([id, neighbor]) AS id, unnest([depth, depth + 1]) AS depth
        FROM waves JOIN arcs USING (id)
        WHERE waves.depth = step
        UNION ALL
        SELECT root, step, paths, id, depth FROM waves WHERE depth < step)
    GROUP BY root, id, step
    HAVING min(depth) >= step
),
levels AS (SELECT root, id, depth, paths FROM waves WHERE depth = step),
parents AS (
    SELECT c.root, c.id, p.id AS parent, p.paths / c.paths AS path_share,
           1 / count(*) OVER (PARTITION BY c.root, c.id) AS equal_share
    FROM levels c
    JOIN arcs USING (id)
    JOIN levels p ON p.root = c.root AND p.id = neighbor AND p.depth = c.depth - 1
)"""

_SIMILAR = f"""{_GRAPH},
common AS (
    SELECT a.id AS src, b.id AS dst, count(*) AS found
    FROM arcs a JOIN arcs b USING (neighbor)
    GROUP BY ALL
),
scored AS (
    SELECT src, dst, s.degree AS src_degree, d.degree AS dst_degree,
           coalesce(found, 0) AS common_neighbors,
           (common_neighbors + 2) / sqrt((src_degree + 1) * (dst_degree + 1)) AS similarity
    FROM edges
    LEFT JOIN common USING (src, dst)
    JOIN degrees s ON s.id = src
    JOIN degrees d ON d.id = dst
)"""


def _flow_ctes(share: str) -> str:
    """Build CTEs ending in `flows`, which propagates each vertex's credit back to the BFS root."""
    return f"""{_SEARCHED},
flows(root, id, parent, credit) AS (
    SELECT root, id, parent, {share} FROM parents
    UNION ALL
    SELECT p.root, p.id, p.parent, sum(credit * {share})
    FROM flows f JOIN parents p ON p.root = f.root AND p.id = f.parent
    GROUP BY p.root, p.id, p.parent
)"""


def _structural_ctes(percent: int) -> str:
    """Build the structural clustering CTEs, ending in `communities(id, community, size)`."""
    return f"""{_SIMILAR},
strong AS (
    FROM scored
    WHERE 10000 * (common_neighbors + 2) * (common_neighbors + 2)
          >= {percent * percent} * (src_degree + 1) * (dst_degree + 1)
),
{components("labels", "strong")},
communities AS (
    SELECT id, coalesce(component, id) AS community, count(*) OVER (PARTITION BY community) AS size
    FROM users LEFT JOIN labels USING (id)
)"""


def _structural_modularity_sql(percent: int) -> str:
    return f"""({_structural_ctes(percent)},
shares AS (
    SELECT community, size, degree / (SELECT sum(degree) FROM degrees) AS share
    FROM communities LEFT JOIN degrees USING (id)
),
totals AS (
    SELECT size, sum(share) AS mass, sum(share ** 2) AS own FROM shares GROUP BY community, size
),
inside AS (
    SELECT avg((s.community = d.community)::INT)
    FROM edges JOIN communities s ON s.id = src JOIN communities d ON d.id = dst
)
SELECT {percent} AS epsilon_pct, count(*) AS community_count,
       coalesce(max(size), 0) AS largest_size,
       (FROM inside) - sum(mass ** 2) AS modularity,
       (FROM inside) - sum(mass ** 2) + sum(own) AS pair_modularity
FROM totals)"""


CORATING_GRAPH = f"{_GRAPH} SELECT * FROM edges"

CINEMA_LINKS = f"{_CINEMA_GRAPH} SELECT * FROM edges"

CORATING_ADJACENCY = f"""{_GRAPH}
SELECT id AS user_id,
       coalesce(list(neighbor ORDER BY neighbor) FILTER (neighbor IS NOT NULL), []) AS neighbors,
       count(neighbor) AS degree
FROM users LEFT JOIN arcs USING (id)
GROUP BY id
"""

CORATING_NEIGHBOR_PAGES = f"""{_CINEMA_GRAPH},
placed AS (
    SELECT id, neighbor, count(neighbor) OVER (PARTITION BY id) AS degree,
           (row_number() OVER (PARTITION BY id ORDER BY neighbor) - 1) // 1000 AS page
    FROM users LEFT JOIN arcs USING (id)
)
SELECT id AS user_id, page::INT AS page_no,
       coalesce(list(neighbor ORDER BY neighbor) FILTER (neighbor IS NOT NULL), []) AS neighbors,
       degree
FROM placed
GROUP BY id, page, degree
"""

CORATING_COMPONENTS = f"""{_GRAPH}, {components("labels", "edges")}
SELECT id AS user_id, coalesce(labels.component, id) AS component,
       count(*) OVER (PARTITION BY coalesce(labels.component, id)) AS component_size
FROM users LEFT JOIN labels USING (id)
"""

TAGGER_COMPONENTS = f"""
WITH RECURSIVE
tagged AS (SELECT DISTINCT user_id AS id, movie_id FROM movie_tags WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.id AS src, b.id AS dst
    FROM tagged a JOIN tagged b ON a.movie_id = b.movie_id AND a.id <= b.id
),
{components("labels", "links")},
totals AS (
    SELECT component, count(DISTINCT id) AS user_count, count(DISTINCT movie_id) AS movie_count
    FROM labels JOIN tagged USING (id)
    GROUP BY component
)
SELECT id AS user_id, component, user_count, movie_count FROM labels JOIN totals USING (component)
"""

REACHABLE_AFTER_REMOVAL = f"""{_GRAPH},
remaining AS (FROM edges WHERE shared_movies > 3),
{components("labels", "remaining")}
SELECT src, dst, coalesce(s.component = d.component, false) AS connected
FROM edges LEFT JOIN labels s ON s.id = src LEFT JOIN labels d ON d.id = dst
WHERE shared_movies = 3
"""

BFS_LEVELS = f"""{_SEARCHED}, {components("labels", "edges")},
roots AS (
    SELECT id AS root FROM labels JOIN degrees USING (id)
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY degree DESC, id) = 1
)
SELECT id AS user_id, root AS root_id, depth,
       coalesce(list(parent ORDER BY parent) FILTER (parent IS NOT NULL), []) AS parents
FROM levels JOIN roots USING (root) LEFT JOIN parents USING (root, id)
GROUP BY id, root, depth
"""

EDGE_BETWEENNESS = f"""{_flow_ctes("equal_share")}
SELECT id AS src, parent AS dst, fsum(credit) AS betweenness
FROM flows
WHERE id < parent
GROUP BY ALL
"""

SHORTEST_PATH_BETWEENNESS = f"""{_flow_ctes("path_share")}
SELECT least(id, parent) AS src, greatest(id, parent) AS dst, fsum(credit) / 2 AS betweenness
FROM flows
GROUP BY ALL
"""

EDGE_REMOVAL_ORDER = f"""
SELECT *, dense_rank() OVER (ORDER BY betweenness DESC) AS tier,
       row_number() OVER (ORDER BY betweenness DESC, src, dst) AS step_no
FROM (SELECT src, dst, round(betweenness, 9) AS betweenness FROM ({EDGE_BETWEENNESS}))
"""

EDGE_STRUCTURAL_SIMILARITY = f"{_SIMILAR} SELECT * FROM scored"

STRUCTURAL_COMMUNITIES = (
    f"{_structural_ctes(75)} SELECT id AS user_id, community FROM communities"
)

STRUCTURAL_MODULARITY_SWEEP = "\nUNION ALL\n".join(
    map(_structural_modularity_sql, (40, 60, 75, 90))
)

STRUCTURAL_ROLES = f"""{_structural_ctes(75)}
SELECT own.id AS user_id,
       CASE WHEN own.size >= 2 THEN 'member'
            WHEN count(DISTINCT other.community) >= 2 THEN 'hub'
            ELSE 'outlier' END AS user_role,
       count(DISTINCT other.community) AS adjacent_communities
FROM communities own
LEFT JOIN arcs USING (id)
LEFT JOIN communities other
       ON other.id = neighbor AND other.size >= 2 AND other.community <> own.community
GROUP BY own.id, own.size
"""

COMMUNITY_MEMBERS = f"""{_structural_ctes(75)}
SELECT community, page::INT AS page_no, list(id ORDER BY id) AS members, size AS member_count
FROM (
    SELECT *, (row_number() OVER (PARTITION BY community ORDER BY id) - 1) // 1000 AS page
    FROM communities)
GROUP BY ALL
"""

COMMUNITY_REPORT_LINES = f"""{_structural_ctes(75)}
SELECT community, count(*) AS member_count,
       '[' || string_agg(id, ',' ORDER BY id) || ']' AS report_line
FROM communities
GROUP BY community
"""

COMMUNITY_TOP_MOVIES = f"""{_structural_ctes(75)},
counted AS (
    SELECT community, movie_id, count(DISTINCT user_id) AS rater_count,
           avg(rating) FILTER (isfinite(rating)) AS rating_avg
    FROM communities JOIN club_ratings ON user_id = id
    WHERE size >= 2
    GROUP BY ALL
)
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY rater_count DESC, movie_id)::INT AS place,
       movie_id, rater_count, rating_avg
FROM counted
QUALIFY place <= 5
"""

# Exact reference values for `corating_density_estimate`.
TRUE_CORATING_DENSITY = """
WITH rated AS (SELECT DISTINCT user_id, movie_id FROM ratings),
shared AS (
    SELECT count(*) AS movies
    FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id
)
SELECT min_shared, user_count,
       (SELECT count(*) FROM shared WHERE movies >= min_shared)
           / nullif(user_count * (user_count - 1) / 2, 0) AS density
FROM unnest([1, 2, 3, 5, 10]) thresholds(min_shared),
     (SELECT count(DISTINCT user_id) AS user_count FROM rated)
"""

CINEMA_LANDMARK_DISTANCES = f"""{_CINEMA_GRAPH},
{components("labels", "edges")},
landmarks AS (
    SELECT id FROM labels JOIN degrees USING (id)
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY degree DESC, id) <= 16
),
levels(root, id, depth) USING KEY (root, id) AS (
    SELECT id, id, 0 FROM landmarks
    UNION
    SELECT DISTINCT wave.root, neighbor, wave.depth + 1
    FROM levels wave JOIN arcs USING (id)
    ANTI JOIN recurring.levels seen ON seen.root = wave.root AND seen.id = neighbor
)
SELECT c.root AS landmark_id, c.id AS user_id, c.depth AS distance,
       count(p.id) AS next_count, min(p.id) AS next_id
FROM levels c
JOIN arcs USING (id)
LEFT JOIN levels p ON p.root = c.root AND p.id = neighbor AND p.depth = c.depth - 1
GROUP BY ALL
"""

USER_LINK_SUGGESTIONS = f"""{_CINEMA_GRAPH},
candidates AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM arcs a JOIN arcs b USING (neighbor)
    WHERE a.id <> b.id
    GROUP BY ALL
)
SELECT c.id AS user_id,
       row_number() OVER (
           PARTITION BY c.id ORDER BY common * common / (o.degree + 1) DESC, other)::INT AS place,
       other AS suggested_id, common AS common_neighbors,
       common / sqrt((u.degree + 1) * (o.degree + 1)) AS similarity
FROM candidates c
JOIN degrees u ON u.id = c.id
JOIN degrees o ON o.id = other
ANTI JOIN arcs ON arcs.id = c.id AND neighbor = other
QUALIFY place <= 10
"""
