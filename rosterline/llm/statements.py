"""Reference implementations of the deduplication jobs in plain DuckDB SQL.

The queries favour clarity over speed. The tests compare each job with its reference query.
"""

EXACT_COPIES = r"""
SELECT
    doc_id,
    min(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = keep_id AS kept,
    sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(ifnull(text, ''), '[ \t-\r]+', ' ', 'g') AS spaced FROM documents
)
WINDOW same AS (PARTITION BY spaced)
"""

COMMON_LINES = r"""
WITH
lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS parts FROM documents)
    )
),
keys AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS is_common FROM lines GROUP BY 1)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_common) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), ''))
        AS kept_sha256
FROM lines JOIN keys USING (key)
GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS parts FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, word, place,
        width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
removals AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats
),
spans AS (
    SELECT *, goes > lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span
    FROM removals
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
    count(*) FILTER (starts_span) AS n_spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, unnest(own) AS shingle, len(own) AS size
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 2, 1))
        ]) AS own
        FROM texts WHERE len(words) > 0
    )
),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    component_id,
    component_size,
    doc_id = component_id AS kept,
    min(doc_id) OVER (PARTITION BY ifnull(text, '')) AS copy_of
FROM documents JOIN (
    SELECT doc_id, min(other_id) AS component_id, count(*) AS component_size FROM reached GROUP BY 1
) USING (doc_id)
"""
