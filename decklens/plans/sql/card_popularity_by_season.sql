WITH c AS ({canonical}),
l AS (SELECT id, seasonId, unnest(maindeck) AS m FROM c),
dc AS (SELECT id, seasonId, m.name AS card, sum(m.n) AS copies FROM l WHERE m.n > 0 GROUP BY ALL),
s AS (SELECT seasonId, count(*) AS seasonDecks FROM c GROUP BY seasonId)
SELECT seasonId, card, count(*) AS decks, CAST(sum(copies) AS BIGINT) AS copies, count(*) / any_value(seasonDecks) AS share
FROM dc JOIN s USING (seasonId) GROUP BY seasonId, card
