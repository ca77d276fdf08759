"""What the reports of the same name return, in DuckDB SQL. The tests compare the two."""

EXACT_DUPLICATE_REPORT = r"""
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(tidy) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy
    FROM documents
)
WINDOW equal AS (PARTITION BY tidy)
"""

REPEATED_PASSAGE_REPORT = r"""
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat
    FROM phrases
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_REPORT = """
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           IF(strlen(payload) >= 1000,
              nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
