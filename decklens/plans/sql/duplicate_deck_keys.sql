WITH c AS ({canonical}),
k AS (
  SELECT 'decks' AS tableName, id FROM decks
  UNION ALL SELECT 'people', id FROM people
  UNION ALL SELECT 'archetypes', id FROM archetypes
  UNION ALL SELECT 'maindecks', id FROM maindecks
  UNION ALL SELECT 'sideboards', id FROM sideboards
  UNION ALL SELECT 'canonical', id FROM c
)
SELECT tableName, id AS keyValue, count(*) AS rows FROM k GROUP BY ALL HAVING count(*) > 1
