WITH r AS ({normalized}),
then_decks AS (
  SELECT * FROM (
    SELECT s.season_id, r.*, row_number() OVER (
      PARTITION BY s.season_id, r.id ORDER BY r.updatedDatetime DESC NULLS LAST, r.fetchedAt DESC) AS rn
    FROM season_codes s JOIN r ON r.fetchedAt < s.ends_at)
  WHERE rn = 1 AND seasonId = season_id AND matches > 2
),
t AS (SELECT seasonId, archetypeId, count(*) AS n, sum(wins) / sum(matches) AS rate FROM then_decks GROUP BY ALL),
c AS (
  SELECT seasonId, archetypeId, count(*) AS n, sum(wins) / sum(matches) AS rate FROM ({canonical})
  WHERE matches > 2 AND seasonId IN (SELECT season_id FROM season_codes) GROUP BY ALL
)
SELECT seasonId, archetypeId, coalesce(t.n, 0) AS decksThen, coalesce(c.n, 0) AS decksNow,
  t.rate AS winRateThen, c.rate AS winRateNow, c.rate - t.rate AS change
FROM t FULL JOIN c USING (seasonId, archetypeId)
