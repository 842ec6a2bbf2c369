WITH c AS ({canonical}),
d AS (SELECT personId, CAST(createdDatetime AS DATE) AS day FROM c WHERE createdDatetime IS NOT NULL),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM d
)
SELECT cal.date, count(DISTINCT d.personId) AS players, count(d.personId) AS decks
FROM cal LEFT JOIN d ON d.day BETWEEN cal.date - INTERVAL 6 DAY AND cal.date
GROUP BY cal.date
