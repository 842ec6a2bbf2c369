WITH c AS ({canonical}),
a AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, personId, createdDatetime,
    coalesce(updatedDatetime, TIMESTAMP '2025-01-01 00:00:00') AS endAt
  FROM c WHERE matches > 0
),
d AS (
  SELECT a.*, unnest(generate_series(0, CAST(floor(date_diff('second', createdDatetime, endAt) / 86400) AS BIGINT))) AS k
  FROM a WHERE endAt >= createdDatetime
),
r AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, personId,
    CAST(strftime(createdDatetime + k * INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS date FROM d WHERE sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both', archetypeId, archetypeName, personId,
    CAST(strftime(createdDatetime + k * INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS date FROM d
)
SELECT seasonId, sourceName, date, archetypeId, archetypeName, count(DISTINCT personId) AS players
FROM r GROUP BY ALL
