SELECT * EXCLUDE (fetchedAt, rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY updatedDatetime DESC NULLS LAST, fetchedAt DESC) AS rn
  FROM ({normalized})
) WHERE rn = 1
