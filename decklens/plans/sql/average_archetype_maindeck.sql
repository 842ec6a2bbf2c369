WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, wins, matches, maindeck AS board FROM c WHERE sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both', archetypeId, archetypeName, wins, matches, maindeck FROM c
),
tot AS (SELECT seasonId, sourceName, archetypeId, archetypeName, count(*) AS groupDecks FROM g GROUP BY ALL),
l AS (SELECT seasonId, sourceName, archetypeId, archetypeName, wins, matches, unnest(board) AS m FROM g),
s AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, m.name AS card,
    count(*) AS decks, sum(wins) AS wins, sum(matches) AS matches, sum(m.n) AS copies
  FROM l GROUP BY ALL
)
SELECT seasonId, sourceName, archetypeId, archetypeName, card, decks,
  CAST(wins AS BIGINT) AS wins, CAST(matches AS BIGINT) AS matches,
  decks / groupDecks AS includeRate,
  copies / decks AS includeAverageNumber,
  CASE WHEN matches = 0 THEN NULL ELSE wins / matches END AS winRate
FROM s JOIN tot USING (seasonId, sourceName, archetypeId, archetypeName)
