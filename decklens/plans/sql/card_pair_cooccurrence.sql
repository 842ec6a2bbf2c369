WITH c AS ({canonical}),
l AS (SELECT id, unnest(maindeck) AS m FROM c),
s AS (SELECT DISTINCT id, m.name AS card FROM l WHERE m.n > 0),
t AS (SELECT greatest(CAST(ceil(count(*) * 2 / 1000.0) AS BIGINT), 2) AS minDecks FROM c),
cd AS (SELECT card, count(*) AS decks FROM s GROUP BY card),
pr AS (
  SELECT a.card AS cardA, b.card AS cardB, count(*) AS together
  FROM s a JOIN s b ON a.id = b.id AND a.card < b.card GROUP BY ALL
)
SELECT cardA, cardB, together, x.decks AS decksA, y.decks AS decksB,
  together / (x.decks + y.decks - together) AS jaccard
FROM pr JOIN cd x ON x.card = cardA JOIN cd y ON y.card = cardB, t
WHERE together >= t.minDecks
