WITH c AS ({canonical})
SELECT personId, count(*) AS decks, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(losses) AS BIGINT) AS losses,
  CAST(sum(draws) AS BIGINT) AS draws, CAST(sum(matches) AS BIGINT) AS matches,
  CASE WHEN sum(matches) = 0 THEN NULL ELSE sum(wins) / sum(matches) END AS winRate,
  count(DISTINCT seasonId) AS seasons, count(DISTINCT archetypeId) FILTER (WHERE archetypeId <> -1) AS archetypes,
  min(createdDatetime) AS firstCreated, max(createdDatetime) AS lastCreated
FROM c GROUP BY personId
