WITH p AS (SELECT page_id, fetched_at, body, try(json(body)) AS j FROM deck_pages),
a AS (
  SELECT page_id, fetched_at, body,
    coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, 'objects') = 'ARRAY', false) AS readable, j
  FROM p
),
f AS (SELECT body, min(page_id) AS first FROM deck_pages GROUP BY body)
SELECT page_id, fetched_at, readable,
  CASE WHEN readable THEN CAST(json_array_length(j, 'objects') AS INTEGER) END AS objects,
  CASE WHEN readable THEN CAST(j->>'total' AS BIGINT) END AS total,
  CASE WHEN f.first < page_id THEN f.first END AS duplicateOf
FROM a JOIN f USING (body)
