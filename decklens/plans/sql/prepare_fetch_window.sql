WITH m AS (SELECT seasonId, max(updatedDatetime) AS mark FROM decks GROUP BY seasonId),
n AS (SELECT count(*) AS seasons FROM season_codes)
SELECT s.season_id AS seasonId,
  coalesce(m.mark, TIMESTAMP '2016-01-01 00:00:00') AS lastUpdated,
  CAST(epoch(coalesce(m.mark, TIMESTAMP '2016-01-01 00:00:00')) AS BIGINT) AS since,
  s.season_id = n.seasons AS isDefault
FROM season_codes s CROSS JOIN n LEFT JOIN m ON m.seasonId = s.season_id
