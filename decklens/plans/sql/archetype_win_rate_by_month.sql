WITH c AS ({canonical})
SELECT CAST(date_trunc('month', createdDatetime) AS DATE) AS month, archetypeId, count(*) AS decks,
  CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(matches) AS BIGINT) AS matches, sum(wins) / sum(matches) AS winRate
FROM c WHERE matches > 2 AND createdDatetime IS NOT NULL GROUP BY ALL
