"""DuckDB reference SQL used by the tests to verify the corpus queries expressible in SQL."""

_WORDS_CTE = r"""
    worded AS (
        SELECT doc_id, coalesce(text, '') AS text, source,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents)"""

WORDS_LEFT_BY_REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE},
    places AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM worded),
    windows AS (
        SELECT doc_id, generate_subscripts(passages, 1) AS place, unnest(passages) AS passage
        FROM (SELECT doc_id, [md5(array_to_string(words[i:i + 49], ' '))
                              FOR i IN range(1, len(words) - 48)] AS passages
              FROM worded)),
    repeats AS (
        SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    kept AS (
        SELECT p.doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY p.place) AS joined
        FROM places p ASOF LEFT JOIN repeats r ON p.doc_id = r.doc_id AND p.place >= r.place
        WHERE r.place IS NULL OR p.place >= r.place + 50
        GROUP BY p.doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(joined, '')) AS kept_sha256
    FROM worded LEFT JOIN kept USING (doc_id)"""
