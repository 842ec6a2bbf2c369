SELECT page_id, fetched_at, page, total, o.id, o.name, o.person, o.personId, o.seasonId, o.competitionId,
  o.sourceName, o.archetypeId, o.archetypeName, o.createdDate, o.updatedDate, o.wins, o.losses, o.draws,
  o.finish, o.retired, o.omw, o.url, o.colors, o.maindeck, o.sideboard
FROM ({scanned_pages})
