WITH r AS (SELECT * FROM deck_records WHERE personId IS NOT NULL),
v AS (
  SELECT personId, count(DISTINCT person) AS handles, count(DISTINCT lower(regexp_replace(person, '^\s+|\s+$', '', 'g'))) AS foldedHandles
  FROM r GROUP BY personId
),
l AS (
  SELECT personId, person AS latestHandle FROM (
    SELECT personId, person, row_number() OVER (PARTITION BY personId ORDER BY fetchedAt DESC, person ASC) AS rk
    FROM r WHERE person IS NOT NULL
  ) WHERE rk = 1
)
SELECT v.personId, handles, foldedHandles, latestHandle, p.name AS storedName
FROM v LEFT JOIN l USING (personId) LEFT JOIN people p ON p.id = v.personId
