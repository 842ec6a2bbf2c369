WITH c AS ({canonical})
SELECT d.id, d.seasonId, d.updatedDatetime,
  CAST(len(c.maindeck) + len(c.sideboard) AS BIGINT) AS canonicalLines
FROM decks d LEFT JOIN c ON c.id = d.id
WHERE d.id NOT IN (SELECT deckId FROM maindecks) AND d.id NOT IN (SELECT deckId FROM sideboards)
