WITH c AS ({canonical}),
k AS (
  SELECT CAST(date_trunc('week', createdDatetime) AS DATE) AS week, archetypeId, count(*) AS decks
  FROM c WHERE createdDatetime IS NOT NULL GROUP BY ALL
),
w AS (SELECT week, sum(decks) AS total FROM k GROUP BY week),
s AS (SELECT k.week, archetypeId, decks, decks / total AS share FROM k JOIN w USING (week))
SELECT s.week, s.archetypeId, s.decks, s.share,
  CASE WHEN w.week IS NULL THEN NULL ELSE coalesce(p.share, 0.0) END AS previousShare,
  s.share - CASE WHEN w.week IS NULL THEN NULL ELSE coalesce(p.share, 0.0) END AS change
FROM s LEFT JOIN s p ON p.week = s.week - INTERVAL 7 DAY AND p.archetypeId = s.archetypeId
LEFT JOIN w ON w.week = s.week - INTERVAL 7 DAY
