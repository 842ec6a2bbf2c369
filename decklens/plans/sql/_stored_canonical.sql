SELECT d.id, d.name,
  coalesce(m.board, []) AS maindeck, coalesce(s.board, []) AS sideboard,
  d.colorHasW, d.colorHasU, d.colorHasB, d.colorHasR, d.colorHasG, d.colorHasC,
  d.createdDatetime, d.updatedDatetime, p.name AS person, d.personId, d.seasonId, d.sourceName, d.url,
  d.archetypeId, a.archetype AS archetypeName, d.competitionId, d.finish, d.retired,
  d.wins, d.losses, d.draws, d.matches, d.omwPercent
FROM decks d
LEFT JOIN people p ON p.id = d.personId
LEFT JOIN archetypes a ON a.id = d.archetypeId
LEFT JOIN (SELECT deckId, list({'n': n, 'name': name} ORDER BY id) AS board FROM maindecks GROUP BY deckId) m ON m.deckId = d.id
LEFT JOIN (SELECT deckId, list({'n': n, 'name': name} ORDER BY id) AS board FROM sideboards GROUP BY deckId) s ON s.deckId = d.id
