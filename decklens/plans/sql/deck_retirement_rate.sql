WITH c AS ({canonical})
SELECT seasonId, archetypeId, count(*) AS leagueDecks, count(*) FILTER (WHERE retired) AS retired,
  count(*) FILTER (WHERE retired) / count(*) AS retiredShare
FROM c WHERE sourceName = 'League' GROUP BY ALL
