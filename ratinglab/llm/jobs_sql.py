"""DuckDB reference queries for the corpus job results that can be expressed in plain SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS run
    FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON other = here
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT DISTINCT id AS item_id, words[place : place + 9] AS run
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS places (place)
    WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM (SELECT doc_id, place, size, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows))
    JOIN windows USING (run)
    WHERE len(run) = size
), summed AS (
    SELECT doc_id AS id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summed USING (id)
WHERE NOT is_item
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces), range(1, 6) AS sizes (size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), absorbed AS (
    SELECT lang, words[first : last] AS words, f
    FROM counts, range(1, 6) AS firsts (first), range(1, 6) AS lasts (last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, words, f)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r, n,
        (1000::HUGEINT * c.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN totals t ON t.lang = c.lang
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
