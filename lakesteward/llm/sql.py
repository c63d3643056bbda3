"""DuckDB reference queries for the corpus jobs with exact SQL equivalents, at default settings."""

REPEATED_PHRASES_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS document, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    windows AS (
        SELECT document, doc_id, unnest(range(1, len(words) - 48)) AS first_place,
               unnest([md5(array_to_string(words[i:i + 49], ' '))
                       FOR i IN range(1, len(words) - 48)]) AS content
        FROM split),
    removed AS (
        SELECT DISTINCT document, unnest(range(first_place, first_place + 50)) AS place
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))),
    kept AS (
        SELECT document, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split)
        ANTI JOIN removed USING (document, place)
        GROUP BY document)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (document)"""

EMBEDDING_GROUPS_SQL = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    reach (vec_id, reached) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT other, reached FROM reach JOIN links USING (vec_id) WHERE reached < other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
           min(reached) AS component_id, vec_id = min(reached) AS kept
    FROM reach GROUP BY vec_id"""
