WITH c AS ({canonical}),
ch AS (
  SELECT c.id, d.id IS NULL AS isNew FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
)
SELECT CAST(count(*) FILTER (WHERE NOT isNew) AS BIGINT) AS replaced,
  CAST(count(*) FILTER (WHERE isNew) AS BIGINT) AS inserted FROM ch
