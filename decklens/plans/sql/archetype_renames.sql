WITH r AS (
  SELECT archetypeId, archetypeName, count(*) AS rows, min(createdDate) AS f, max(createdDate) AS l
  FROM deck_records WHERE archetypeId IS NOT NULL AND archetypeName IS NOT NULL AND archetypeName <> ''
  GROUP BY ALL
)
SELECT archetypeId, archetypeName, rows, to_timestamp(f) AS firstSeen, to_timestamp(l) AS lastSeen
FROM r WHERE archetypeId IN (SELECT archetypeId FROM r GROUP BY archetypeId HAVING count(*) > 1)
