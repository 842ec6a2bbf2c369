WITH c AS ({canonical}),
l AS (
  SELECT id, seasonId, createdDatetime, unnest(maindeck) AS m FROM c
  UNION ALL SELECT id, seasonId, createdDatetime, unnest(sideboard) AS m FROM c
)
SELECT m.name AS card, min(createdDatetime) AS firstSeen, min(seasonId) AS firstSeason, max(seasonId) AS lastSeason,
  count(DISTINCT id) AS decks
FROM l WHERE m.n > 0 GROUP BY m.name
