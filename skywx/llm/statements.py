"""Reference DuckDB SQL that defines the expected results of selected queries. Not optimized for performance."""

EXACT_DUPLICATES = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
        first_value(doc_id) OVER (PARTITION BY content ORDER BY characters DESC, doc_id) AS keep_id
    FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM grouped
"""

URL_VERDICTS = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""
