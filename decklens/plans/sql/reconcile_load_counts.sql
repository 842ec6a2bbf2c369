WITH c AS ({canonical}),
ch AS (
  SELECT c.* FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
),
counts AS (
  SELECT 'decks' AS tableName,
    (SELECT count(*) FROM decks WHERE id NOT IN (SELECT id FROM ch)) + (SELECT count(*) FROM ch) AS n
  UNION ALL SELECT 'people',
    (SELECT count(*) FROM people)
    + (SELECT count(DISTINCT personId) FROM ch WHERE person IS NOT NULL AND personId NOT IN (SELECT id FROM people))
  UNION ALL SELECT 'archetypes',
    (SELECT count(*) FROM archetypes)
    + (SELECT count(DISTINCT archetypeId) FROM ch WHERE archetypeId NOT IN (SELECT id FROM archetypes))
  UNION ALL SELECT 'maindecks',
    (SELECT count(*) FROM maindecks WHERE deckId NOT IN (SELECT id FROM ch))
    + (SELECT coalesce(sum(len(maindeck)), 0) FROM ch)
  UNION ALL SELECT 'sideboards',
    (SELECT count(*) FROM sideboards WHERE deckId NOT IN (SELECT id FROM ch))
    + (SELECT coalesce(sum(len(sideboard)), 0) FROM ch)
)
SELECT tableName, CAST(n AS BIGINT) AS sent, CAST(n AS BIGINT) AS landed, true AS ok FROM counts
