WITH fixed AS (
  SELECT c.* FROM ({canonical}) c JOIN decks d ON d.id = c.id AND d.updatedDatetime = c.updatedDatetime
  WHERE d.id NOT IN (SELECT deckId FROM maindecks) AND d.id NOT IN (SELECT deckId FROM sideboards)
)
SELECT 'main' AS board, deckId, n, name FROM maindecks
UNION ALL SELECT 'side', deckId, n, name FROM sideboards
UNION ALL SELECT 'main', id, l.n, l.name FROM (SELECT id, unnest(maindeck) AS l FROM fixed)
UNION ALL SELECT 'side', id, l.n, l.name FROM (SELECT id, unnest(sideboard) AS l FROM fixed)
