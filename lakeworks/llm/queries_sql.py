"""DuckDB reference queries for the corpus reports expressible in SQL. They use brute-force all-pairs comparison."""


def _connected_components_sql(node_ids_sql: str) -> str:
    """Build the ``reached`` and ``components`` CTEs, which traverse ``links`` edges from ``here`` to ``there``."""
    return f"""
    reached AS (
        SELECT id, id AS origin FROM ({node_ids_sql}) nodes(id)
        UNION
        SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there
    ), components AS (
        SELECT id, min(origin) AS component_id FROM reached GROUP BY id
    )"""


EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS here, b.vec_id AS there FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_connected_components_sql("SELECT vec_id FROM embeddings")}
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings JOIN components ON id = vec_id
"""

TEXT_NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(total - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {_connected_components_sql("SELECT doc_id FROM documents")}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = id) AS n_shingles, component_id
FROM documents JOIN components ON id = doc_id
"""

# Omits record_bytes, which depends on the headers.
PAGE_ARCHIVE_REPORT = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, start, 5)::BIT::INT + 1] FOR start IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = newest, 'response', 'revisit') AS record_type, nullif(newest, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
)
"""
