WITH c AS ({canonical}),
r AS (
  SELECT competitionId, id, row_number() OVER (
    PARTITION BY competitionId
    ORDER BY CASE WHEN finish = 1 THEN 0 ELSE 1 END,
      CASE WHEN finish = 1 THEN 0 ELSE -wins END,
      CASE WHEN finish = 1 THEN 0 ELSE losses END, id) AS rk
  FROM c
)
SELECT competitionId, min(seasonId) AS seasonId, count(*) AS decks, count(DISTINCT personId) AS players,
  CAST(sum(matches) AS BIGINT) AS matches,
  (SELECT id FROM r WHERE r.competitionId = c.competitionId AND rk = 1) AS topDeckId
FROM c GROUP BY competitionId
