WITH c AS ({canonical})
SELECT c.id, c.updatedDatetime, d.updatedDatetime AS storedUpdatedDatetime, d.id IS NULL AS isNew
FROM c LEFT JOIN decks d ON d.id = c.id
WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
