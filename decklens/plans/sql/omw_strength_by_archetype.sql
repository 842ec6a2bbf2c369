WITH c AS ({canonical})
SELECT seasonId, archetypeId, count(*) AS decks, count(omwPercent) AS omwDecks, avg(omwPercent) AS avgOmw
FROM c GROUP BY ALL
