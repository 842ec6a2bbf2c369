SELECT sourceName AS value, count(*) AS rows, count(DISTINCT id) AS decks
FROM deck_records WHERE sourceName IS NULL OR sourceName NOT IN ('League', 'Gatherling')
GROUP BY sourceName
