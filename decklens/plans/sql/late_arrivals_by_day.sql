WITH r AS (
  SELECT *,
    max(updatedDate) OVER (PARTITION BY id ORDER BY fetchedAt
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
  FROM deck_records
)
SELECT CAST(timezone('UTC', fetchedAt) AS DATE) AS fetchDate, count(*) AS rows,
  count(*) FILTER (WHERE epoch(fetchedAt) - coalesce(greatest(createdDate, updatedDate), createdDate) > 604800) AS lateRows,
  count(*) FILTER (WHERE updatedDate < prior) AS staleRows
FROM r GROUP BY ALL
