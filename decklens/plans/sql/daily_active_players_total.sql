WITH c AS ({canonical}),
a AS (
  SELECT personId, createdDatetime, coalesce(updatedDatetime, TIMESTAMP '2025-01-01 00:00:00') AS endAt
  FROM c WHERE matches > 0
),
d AS (
  SELECT personId, createdDatetime,
    unnest(generate_series(0, CAST(floor(date_diff('second', createdDatetime, endAt) / 86400) AS BIGINT))) AS k
  FROM a WHERE endAt >= createdDatetime
)
SELECT CAST(strftime(createdDatetime + k * INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS date, count(DISTINCT personId) AS players
FROM d GROUP BY ALL
