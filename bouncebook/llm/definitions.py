"""Reference implementations of corpus jobs in DuckDB SQL, not designed to scale."""

REPEATED_WORDS_REMOVED = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM split
),
windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS spelled
    FROM numbered
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (
    SELECT doc_id, position FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 13)) AS position FROM repeats
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1:i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
"""
