WITH c AS ({canonical})
SELECT 'decks' AS tableName, count(*) AS rows FROM c
UNION ALL SELECT 'people', count(DISTINCT personId) FROM c WHERE person IS NOT NULL
UNION ALL SELECT 'archetypes', count(DISTINCT archetypeId) FROM c
UNION ALL SELECT 'maindecks', CAST(coalesce(sum(len(maindeck)), 0) AS BIGINT) FROM c
UNION ALL SELECT 'sideboards', CAST(coalesce(sum(len(sideboard)), 0) AS BIGINT) FROM c
