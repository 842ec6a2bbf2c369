WITH c AS ({canonical})
SELECT seasonId,
  CASE WHEN colorHasW THEN 'W' ELSE '' END || CASE WHEN colorHasU THEN 'U' ELSE '' END ||
  CASE WHEN colorHasB THEN 'B' ELSE '' END || CASE WHEN colorHasR THEN 'R' ELSE '' END ||
  CASE WHEN colorHasG THEN 'G' ELSE '' END || CASE WHEN colorHasC THEN 'C' ELSE '' END AS colors,
  count(*) AS decks, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(matches) AS BIGINT) AS matches,
  sum(wins) / sum(matches) AS winRate
FROM c WHERE matches > 2 GROUP BY ALL
