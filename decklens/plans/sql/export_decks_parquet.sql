WITH c AS ({canonical})
SELECT * REPLACE (coalesce(seasonId, -1) AS seasonId, coalesce(archetypeId, -1) AS archetypeId,
  coalesce(archetypeName, '<null>') AS archetypeName)
FROM c
