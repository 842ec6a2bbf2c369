WITH s AS (
  SELECT c.*, d AS old,
    (SELECT list_sort(coalesce(list({'n': n, 'name': name}), [])) FROM maindecks WHERE deckId = c.id) AS oldMain,
    (SELECT list_sort(coalesce(list({'n': n, 'name': name}), [])) FROM sideboards WHERE deckId = c.id) AS oldSide
  FROM ({canonical}) c JOIN decks d ON d.id = c.id AND d.updatedDatetime = c.updatedDatetime
)
SELECT id, columnName FROM (
  SELECT id, unnest([
    CASE WHEN old.name IS DISTINCT FROM name THEN 'name' END,
    CASE WHEN old.colorHasW IS DISTINCT FROM colorHasW THEN 'colorHasW' END,
    CASE WHEN old.colorHasU IS DISTINCT FROM colorHasU THEN 'colorHasU' END,
    CASE WHEN old.colorHasB IS DISTINCT FROM colorHasB THEN 'colorHasB' END,
    CASE WHEN old.colorHasR IS DISTINCT FROM colorHasR THEN 'colorHasR' END,
    CASE WHEN old.colorHasG IS DISTINCT FROM colorHasG THEN 'colorHasG' END,
    CASE WHEN old.colorHasC IS DISTINCT FROM colorHasC THEN 'colorHasC' END,
    CASE WHEN old.createdDatetime IS DISTINCT FROM createdDatetime THEN 'createdDatetime' END,
    CASE WHEN old.personId IS DISTINCT FROM personId THEN 'personId' END,
    CASE WHEN old.seasonId IS DISTINCT FROM seasonId THEN 'seasonId' END,
    CASE WHEN old.sourceName IS DISTINCT FROM sourceName THEN 'sourceName' END,
    CASE WHEN old.url IS DISTINCT FROM url THEN 'url' END,
    CASE WHEN old.archetypeId IS DISTINCT FROM archetypeId THEN 'archetypeId' END,
    CASE WHEN old.competitionId IS DISTINCT FROM competitionId THEN 'competitionId' END,
    CASE WHEN old.finish IS DISTINCT FROM finish THEN 'finish' END,
    CASE WHEN old.retired IS DISTINCT FROM retired THEN 'retired' END,
    CASE WHEN old.wins IS DISTINCT FROM wins THEN 'wins' END,
    CASE WHEN old.losses IS DISTINCT FROM losses THEN 'losses' END,
    CASE WHEN old.draws IS DISTINCT FROM draws THEN 'draws' END,
    CASE WHEN old.matches IS DISTINCT FROM matches THEN 'matches' END,
    CASE WHEN old.omwPercent IS DISTINCT FROM omwPercent THEN 'omwPercent' END,
    CASE WHEN oldMain IS DISTINCT FROM list_sort(maindeck) THEN 'maindeck' END,
    CASE WHEN oldSide IS DISTINCT FROM list_sort(sideboard) THEN 'sideboard' END
  ]) AS columnName FROM s
) WHERE columnName IS NOT NULL GROUP BY ALL
