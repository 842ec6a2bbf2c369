WITH c AS ({canonical}),
l AS (SELECT id, seasonId, unnest(maindeck) AS m FROM c),
dc AS (SELECT id, seasonId, m.name AS card FROM l WHERE m.n > 0 GROUP BY ALL),
s AS (SELECT seasonId, count(*) AS seasonDecks FROM c GROUP BY seasonId),
p AS (SELECT seasonId, card, count(*) / any_value(seasonDecks) AS share FROM dc JOIN s USING (seasonId) GROUP BY seasonId, card)
SELECT p.seasonId, p.card, p.share,
  CASE WHEN s.seasonId IS NULL THEN NULL ELSE coalesce(q.share, 0.0) END AS previousShare,
  p.share - CASE WHEN s.seasonId IS NULL THEN NULL ELSE coalesce(q.share, 0.0) END AS change
FROM p LEFT JOIN p q ON q.seasonId = p.seasonId - 1 AND q.card = p.card
LEFT JOIN s ON s.seasonId = p.seasonId - 1
