WITH scanned_records AS (
  SELECT o.id, o.name, o.person, o.personId, o.seasonId, o.competitionId, o.sourceName, o.archetypeId,
    o.archetypeName, o.createdDate, o.updatedDate, o.wins, o.losses, o.draws, o.finish, o.retired, o.omw,
    o.url, o.colors, o.maindeck, o.sideboard, fetched_at AS fetchedAt
  FROM ({scanned_pages})
),
c AS ({canonical:scanned_records}),
ch AS (
  SELECT c.* FROM c LEFT JOIN decks d ON d.id = c.id
  WHERE d.id IS NULL OR d.updatedDatetime IS NULL OR d.updatedDatetime < c.updatedDatetime
)
SELECT id, name, colorHasW, colorHasU, colorHasB, colorHasR, colorHasG, colorHasC, createdDatetime, updatedDatetime, personId, seasonId, sourceName, url, archetypeId, competitionId, finish, retired, wins, losses, draws, matches, omwPercent
FROM decks WHERE id NOT IN (SELECT id FROM ch)
UNION ALL
SELECT id, name, colorHasW, colorHasU, colorHasB, colorHasR, colorHasG, colorHasC, createdDatetime, updatedDatetime, personId, seasonId, sourceName, url, archetypeId, competitionId, finish, retired, wins, losses, draws, matches, omwPercent
FROM ch
