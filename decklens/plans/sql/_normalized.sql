SELECT
  id, name, maindeck, sideboard,
  coalesce(list_contains(colors, 'W'), false) AS colorHasW,
  coalesce(list_contains(colors, 'U'), false) AS colorHasU,
  coalesce(list_contains(colors, 'B'), false) AS colorHasB,
  coalesce(list_contains(colors, 'R'), false) AS colorHasR,
  coalesce(list_contains(colors, 'G'), false) AS colorHasG,
  coalesce(list_contains(colors, 'C'), false) AS colorHasC,
  make_timestamp(createdDate * 1000000) AS createdDatetime,
  make_timestamp(updatedDate * 1000000) AS updatedDatetime,
  person, personId, seasonId,
  CASE WHEN sourceName IN ('League', 'Gatherling') THEN sourceName END AS sourceName,
  'https://decksite.example' || url AS url,
  coalesce(archetypeId, -1) AS archetypeId,
  coalesce(nullif(archetypeName, ''), 'N/A') AS archetypeName,
  competitionId, finish,
  coalesce(retired = 1, false) AS retired,
  wins, losses, draws,
  wins + losses + draws AS matches,
  TRY_CAST(nullif(replace(omw, '%', ''), '') AS INTEGER) AS omwPercent,
  fetchedAt
FROM deck_records
WHERE personId IS NOT NULL
