-- Loads one UTC fetch day at a time, in day order: the day's current version of a deck
-- replaces the deck held so far when none is held, its time is null, or it is strictly older.
WITH RECURSIVE
n AS (SELECT *, CAST(fetchedAt AS DATE) AS fetchDay FROM ({normalized})),
day_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, fetchDay ORDER BY updatedDatetime DESC NULLS LAST, fetchedAt DESC) AS rn
    FROM n
  ) WHERE rn = 1
),
flat AS (
  SELECT id, fetchDay, updatedDatetime, name, colorHasW, colorHasU, colorHasB, colorHasR, colorHasG, colorHasC,
         createdDatetime, personId, seasonId, sourceName, url, archetypeId, competitionId, finish, retired,
         wins, losses, draws, matches, omwPercent
  FROM day_current
),
steps AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY fetchDay) AS k, updatedDatetime AS t,
         {'id': id, 'name': name, 'colorHasW': colorHasW, 'colorHasU': colorHasU, 'colorHasB': colorHasB,
          'colorHasR': colorHasR, 'colorHasG': colorHasG, 'colorHasC': colorHasC,
          'createdDatetime': createdDatetime, 'updatedDatetime': updatedDatetime, 'personId': personId,
          'seasonId': seasonId, 'sourceName': sourceName, 'url': url, 'archetypeId': archetypeId,
          'competitionId': competitionId, 'finish': finish, 'retired': retired, 'wins': wins,
          'losses': losses, 'draws': draws, 'matches': matches, 'omwPercent': omwPercent} AS r
  FROM flat
),
held AS (
  SELECT ids.id, 0 AS k, d.updatedDatetime AS t, d.id IS NOT NULL AS present,
         {'id': d.id, 'name': d.name, 'colorHasW': d.colorHasW, 'colorHasU': d.colorHasU,
          'colorHasB': d.colorHasB, 'colorHasR': d.colorHasR, 'colorHasG': d.colorHasG,
          'colorHasC': d.colorHasC, 'createdDatetime': d.createdDatetime,
          'updatedDatetime': d.updatedDatetime, 'personId': d.personId, 'seasonId': d.seasonId,
          'sourceName': d.sourceName, 'url': d.url, 'archetypeId': d.archetypeId,
          'competitionId': d.competitionId, 'finish': d.finish, 'retired': d.retired, 'wins': d.wins,
          'losses': d.losses, 'draws': d.draws, 'matches': d.matches, 'omwPercent': d.omwPercent} AS r
  FROM (SELECT id FROM steps UNION SELECT id FROM decks) ids LEFT JOIN decks d ON d.id = ids.id
  UNION ALL
  SELECT h.id, h.k + 1,
         CASE WHEN NOT h.present OR h.t IS NULL OR h.t < s.t THEN s.t ELSE h.t END,
         TRUE,
         CASE WHEN NOT h.present OR h.t IS NULL OR h.t < s.t THEN s.r ELSE h.r END
  FROM held h JOIN steps s ON s.id = h.id AND s.k = h.k + 1
),
final AS (
  SELECT arg_max(r, k) AS r, arg_max(present, k) AS present FROM held GROUP BY id
)
SELECT unnest(r) FROM final WHERE present
