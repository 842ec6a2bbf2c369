WITH c AS ({canonical}),
pa AS (SELECT personId, archetypeId, count(*) AS n FROM c WHERE archetypeId <> -1 GROUP BY ALL),
t AS (SELECT personId, archetypeId, n, row_number() OVER (PARTITION BY personId ORDER BY n DESC, archetypeId ASC) AS rk FROM pa),
s AS (SELECT personId, CAST(sum(n) AS BIGINT) AS decks, count(*) AS archetypes FROM pa GROUP BY personId)
SELECT s.personId, decks, archetypes, t.archetypeId AS topArchetypeId, t.n / decks AS topShare
FROM s JOIN t ON t.personId = s.personId AND t.rk = 1
