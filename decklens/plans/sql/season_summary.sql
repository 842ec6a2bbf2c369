WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName, personId, competitionId, matches, archetypeId FROM c WHERE sourceName IS NOT NULL
  UNION ALL SELECT seasonId, 'Both', personId, competitionId, matches, archetypeId FROM c
)
SELECT seasonId, sourceName, count(*) AS decks, count(DISTINCT personId) AS players,
  count(DISTINCT competitionId) AS competitions, CAST(sum(matches) AS BIGINT) AS matches,
  count(*) FILTER (WHERE archetypeId = -1) / count(*) AS unknownShare
FROM g GROUP BY ALL
