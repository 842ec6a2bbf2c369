WITH c AS ({canonical})
SELECT id, name, colorHasW, colorHasU, colorHasB, colorHasR, colorHasG, colorHasC, createdDatetime, updatedDatetime, personId, seasonId, sourceName, url, archetypeId, competitionId, finish, retired, wins, losses, draws, matches, omwPercent
FROM c
