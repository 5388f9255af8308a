"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

DOCUMENTS_WITHOUT_REPEATS = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER - 1 AS position
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    ), windows AS (
        SELECT doc_id, position, lead(position, 2) OVER onward AS last_position,
               [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS content
        FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
        WHERE bare <> '' WINDOW onward AS (PARTITION BY doc_id ORDER BY position)
    ), later AS (
        SELECT * FROM windows WHERE last_position IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, position) > 1
    ), covered AS (
        SELECT DISTINCT doc_id, unnest(generate_series(position, last_position)) AS position, true AS is_cut FROM later
    ), rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_cut IS NULL), '') AS rest,
               count(*) AS total, list(position::INTEGER ORDER BY position) FILTER (is_cut) AS cut
        FROM lines LEFT JOIN covered USING (doc_id, position) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(rest, text) AS text, coalesce(total, 0)::INTEGER AS n_lines,
           coalesce(len(cut), 0)::INTEGER AS n_removed, coalesce(cut, []) AS removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

NEAREST_VECTORS = f"""
    WITH whole AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_FINITE_VECTORS})),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank
    FROM scored QUALIFY rank <= 5
"""

# Connected components. Requires tables nodes(id) and links(id, other), with every edge in both directions.
_GROUPS = """
    reach(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    ), groups AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
        FROM reach GROUP BY id
    )
"""

EMBEDDING_GROUPS = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
    finite AS MATERIALIZED ({_FINITE_VECTORS}),
    usable AS MATERIALIZED (SELECT * FROM finite WHERE list_dot_product(vector, vector) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
    ), {_GROUPS}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups
"""

DOCUMENT_GROUPS = rf"""
    WITH RECURSIVE nodes AS (SELECT doc_id AS id FROM documents),
    words AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle FROM words WHERE len(words) > 0
    ), sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
    links AS MATERIALIZED (
        SELECT pairs.id, other FROM (
            SELECT a.id, b.id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
        ) pairs JOIN sizes a ON a.id = pairs.id JOIN sizes b ON b.id = other
        WHERE 100 * shared >= 85 * (a.size + b.size - shared)
    ), {_GROUPS}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, n_links FROM groups LEFT JOIN sizes USING (id)
"""
