WITH l AS (
  SELECT b.name AS cardName, d.archetypeId, count(*) AS numDecks, sum(b.n) AS copies,
    sum(d.wins) AS wins, sum(d.matches) AS matches
  FROM maindecks b JOIN decks d ON d.id = b.deckId GROUP BY ALL
),
t AS (SELECT archetypeId, count(*) AS archDecks FROM decks GROUP BY archetypeId)
SELECT cardName, a.archetype, numDecks,
  numDecks / archDecks AS avgIncludeRate, copies / numDecks AS avgIncludeN,
  CASE WHEN matches = 0 THEN 0.0 ELSE wins / matches END AS winRate,
  (wins + 1) / (matches + 2) AS smoothWinRate
FROM l JOIN t USING (archetypeId) JOIN archetypes a ON a.id = l.archetypeId
