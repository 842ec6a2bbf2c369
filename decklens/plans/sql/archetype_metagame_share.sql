WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName, archetypeId FROM c WHERE sourceName IS NOT NULL
  UNION ALL SELECT seasonId, 'Both', archetypeId FROM c
),
k AS (SELECT seasonId, sourceName, archetypeId, count(*) AS decks FROM g GROUP BY ALL)
SELECT seasonId, sourceName, archetypeId, decks,
  decks / sum(decks) OVER (PARTITION BY seasonId, sourceName) AS share,
  CAST(row_number() OVER (PARTITION BY seasonId, sourceName ORDER BY decks DESC, archetypeId ASC) AS INTEGER) AS rank
FROM k
