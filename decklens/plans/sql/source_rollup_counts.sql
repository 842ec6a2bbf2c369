WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName FROM c WHERE sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both' FROM c
)
SELECT seasonId, sourceName, count(*) AS decks FROM g GROUP BY ALL
