SELECT id, fetchedAt, 'personId' AS checkName, CAST(NULL AS VARCHAR) AS value FROM deck_records WHERE personId IS NULL
UNION ALL
SELECT id, fetchedAt, 'sourceName', sourceName FROM deck_records
WHERE sourceName IS NOT NULL AND sourceName NOT IN ('League', 'Gatherling')
UNION ALL
SELECT id, fetchedAt, 'omw', omw FROM deck_records
WHERE omw IS NOT NULL AND omw <> '' AND NOT regexp_full_match(omw, '[0-9]+%')
