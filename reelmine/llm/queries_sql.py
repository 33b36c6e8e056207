"""DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_TERMS = r"regexp_extract_all({text}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
_LOWER = "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), sets AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_sort(list_distinct({_WORDS.format(text=_LOWER.format(text="line"))})) AS words
    FROM lines
), firsts AS MATERIALIZED (
    SELECT min(place) AS place, words, len(words) AS size FROM sets GROUP BY words
), tokens AS MATERIALIZED (
    SELECT place, size, unnest(words) AS word FROM firsts
), matched AS (
    SELECT later.place
    FROM tokens AS later JOIN tokens AS earlier USING (word)
    WHERE earlier.place < later.place
      AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, len(words) > 0 AND place NOT IN (
        SELECT place FROM firsts EXCEPT SELECT place FROM matched
    ) AS removed
    FROM sets
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed),
                left(any_value(text), 0)) AS text,
       count(*) FILTER (len(words) > 0) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format(text=_LOWER.format(text="text"))} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER onward IS NOT NULL
), sets AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), members AS MATERIALIZED (
    FROM shingles JOIN sets USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

BENCHMARK_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_TERMS.format(text=_LOWER.format(text="text"))}) AS term
          FROM documents)
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS length FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    GROUP BY term, size
), items AS (
    SELECT DISTINCT item_id, unnest({_TERMS.format(text=_LOWER.format(text="text"))}) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * size // length))))
               ::BIGINT AS score
    FROM items JOIN weights USING (term) JOIN counts USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), tested AS MATERIALIZED (
    SELECT coalesce(source, '') AS part, quality, toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM (SELECT *, coalesce(text, '') AS body, {_WORDS.format(text="text")} AS words
          FROM documents)
    LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6)
                  AS removed_at
    FROM tested, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
"""
