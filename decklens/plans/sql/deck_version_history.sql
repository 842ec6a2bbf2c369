WITH r AS (
  SELECT id, fetchedAt, updatedDate, archetypeId,
    max(updatedDate) OVER (PARTITION BY id ORDER BY fetchedAt
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
  FROM deck_records
)
SELECT id, count(*) AS rows,
  count(DISTINCT updatedDate) + max(CASE WHEN updatedDate IS NULL THEN 1 ELSE 0 END) AS versions,
  min(fetchedAt) AS firstFetchedAt, max(fetchedAt) AS lastFetchedAt,
  coalesce(bool_or(updatedDate < prior), false) AS outOfOrder,
  count(DISTINCT archetypeId) > 1 AS reclassified
FROM r GROUP BY id
