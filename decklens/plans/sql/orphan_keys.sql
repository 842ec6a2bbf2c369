SELECT 'maindecks' AS tableName, 'deckId' AS columnName, deckId AS value, count(*) AS rows
FROM maindecks WHERE deckId NOT IN (SELECT id FROM decks) GROUP BY deckId
UNION ALL
SELECT 'sideboards', 'deckId', deckId, count(*) FROM sideboards WHERE deckId NOT IN (SELECT id FROM decks) GROUP BY deckId
UNION ALL
SELECT 'decks', 'personId', personId, count(*) FROM decks WHERE personId NOT IN (SELECT id FROM people) GROUP BY personId
UNION ALL
SELECT 'decks', 'archetypeId', archetypeId, count(*) FROM decks WHERE archetypeId NOT IN (SELECT id FROM archetypes) GROUP BY archetypeId
