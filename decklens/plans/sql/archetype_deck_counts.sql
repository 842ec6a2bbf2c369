WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName FROM c WHERE sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both', archetypeId, archetypeName FROM c
)
SELECT seasonId, sourceName, archetypeId, archetypeName, count(*) AS decks FROM g GROUP BY ALL
