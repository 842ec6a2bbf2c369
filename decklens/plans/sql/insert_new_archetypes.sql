WITH c AS ({canonical}),
ch AS (
  SELECT c.* FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
)
SELECT id, archetype FROM archetypes
UNION ALL
SELECT archetypeId AS id, arg_min(archetypeName, id) AS archetype FROM ch
WHERE archetypeId NOT IN (SELECT id FROM archetypes)
GROUP BY archetypeId
