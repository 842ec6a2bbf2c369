WITH c AS ({canonical}),
ch AS (
  SELECT c.* FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
)
SELECT id, name FROM people
UNION ALL
SELECT personId AS id, arg_min(person, id) AS name FROM ch
WHERE person IS NOT NULL AND personId NOT IN (SELECT id FROM people)
GROUP BY personId
