WITH c AS ({canonical}),
l AS (SELECT id, archetypeId, unnest(maindeck) AS m FROM c),
s AS (SELECT DISTINCT id, archetypeId, m.name AS card FROM l WHERE m.n > 0),
tot AS (SELECT count(*) AS n FROM c),
ov AS (SELECT card, count(*) / any_value(tot.n) AS overall FROM s, tot GROUP BY card),
ad AS (SELECT archetypeId, count(*) AS archDecks FROM c GROUP BY archetypeId),
ia AS (
  SELECT archetypeId, card, count(*) AS decks FROM s WHERE archetypeId <> -1 GROUP BY ALL
)
SELECT archetypeId, card, decks, decks / archDecks AS inArch, overall, (decks / archDecks) / overall AS lift
FROM ia JOIN ad USING (archetypeId) JOIN ov USING (card)
WHERE decks / archDecks >= 0.5 AND (decks / archDecks) / overall >= 3
