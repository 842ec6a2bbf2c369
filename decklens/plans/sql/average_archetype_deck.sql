WITH c AS ({canonical}),
g AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, CAST(matches AS BIGINT) AS weight, maindeck, sideboard FROM c WHERE sourceName IS NOT NULL
  UNION ALL
  SELECT seasonId, 'Both', archetypeId, archetypeName, CAST(matches AS BIGINT), maindeck, sideboard FROM c
),
counts AS (SELECT seasonId, sourceName, archetypeId, archetypeName, count(*) AS decks FROM g GROUP BY ALL),
lines AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, weight, 'main' AS board, unnest(maindeck) AS m FROM g
  UNION ALL
  SELECT seasonId, sourceName, archetypeId, archetypeName, weight, 'side' AS board, unnest(sideboard) AS m FROM g
),
copies AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, board, weight, m.name AS card,
    unnest(generate_series(0, m.n - 1)) AS copy
  FROM lines WHERE m.n > 0
),
slots AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, board, card, copy, sum(weight) AS w
  FROM copies GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY seasonId, sourceName, archetypeId, archetypeName, board
    ORDER BY w DESC, card ASC, copy ASC) AS rk
  FROM slots
),
kept AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, board, card, count(*) AS n
  FROM ranked WHERE rk <= CASE board WHEN 'main' THEN 60 ELSE 15 END GROUP BY ALL
),
arr AS (
  SELECT seasonId, sourceName, archetypeId, archetypeName, board,
    list({'name': card, 'n': n} ORDER BY n DESC, card ASC) AS cards
  FROM kept GROUP BY ALL
)
SELECT k.seasonId, k.sourceName, k.archetypeId, k.archetypeName, k.decks,
  coalesce(m.cards, []) AS maindeck, coalesce(s.cards, []) AS sideboard
FROM counts k
LEFT JOIN arr m ON m.board = 'main' AND m.seasonId = k.seasonId AND m.sourceName = k.sourceName
  AND m.archetypeId = k.archetypeId AND m.archetypeName = k.archetypeName
LEFT JOIN arr s ON s.board = 'side' AND s.seasonId = k.seasonId AND s.sourceName = k.sourceName
  AND s.archetypeId = k.archetypeId AND s.archetypeName = k.archetypeName
