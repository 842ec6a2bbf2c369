WITH c AS ({canonical}),
d AS (SELECT DISTINCT personId, CAST(createdDatetime AS DATE) AS day FROM c WHERE createdDatetime IS NOT NULL),
i AS (SELECT personId, day, day - CAST(row_number() OVER (PARTITION BY personId ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT personId, island, count(*) AS len, min(day) AS start FROM i GROUP BY ALL),
b AS (SELECT personId, start, len, row_number() OVER (PARTITION BY personId ORDER BY len DESC, start ASC) AS rk FROM r)
SELECT personId, (SELECT count(*) FROM d WHERE d.personId = b.personId) AS activeDates,
  CAST(len AS INTEGER) AS longestStreak, start AS streakStart
FROM b WHERE rk = 1
