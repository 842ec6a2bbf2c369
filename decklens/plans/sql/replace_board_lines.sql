WITH c AS ({canonical}),
ch AS (
  SELECT c.* FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
),
nm AS (SELECT id AS deckId, unnest(maindeck) AS l FROM ch),
ns AS (SELECT id AS deckId, unnest(sideboard) AS l FROM ch)
SELECT 'main' AS board, deckId, n, name FROM maindecks WHERE deckId NOT IN (SELECT id FROM ch)
UNION ALL SELECT 'side', deckId, n, name FROM sideboards WHERE deckId NOT IN (SELECT id FROM ch)
UNION ALL SELECT 'main', deckId, l.n, l.name FROM nm
UNION ALL SELECT 'side', deckId, l.n, l.name FROM ns
