WITH c AS ({canonical}),
r AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, personId, wins, matches FROM c WHERE matches > 2 AND sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both', archetypeId, archetypeName, personId, wins, matches FROM c WHERE matches > 2
)
SELECT seasonId, sourceName, archetypeId, archetypeName,
  count(DISTINCT personId) AS players, count(*) AS decks,
  CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(matches) AS BIGINT) AS matches,
  sum(wins) / sum(matches) AS winRate,
  (sum(wins) + 1) / (sum(matches) + 2) AS smoothedWinRate
FROM r GROUP BY ALL
