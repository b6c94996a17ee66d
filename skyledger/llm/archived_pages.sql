WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        row_number() OVER equal > 1 AND payload_bytes >= 100 AS is_revisit,
        first_value(page_id) OVER equal AS original
    FROM pages
    WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM payloads
