WITH c AS ({canonical}),
l AS (SELECT id, unnest(maindeck) AS m FROM c),
pc AS (SELECT id, m.name AS name, CAST(sum(m.n) AS BIGINT) AS n FROM l GROUP BY ALL HAVING sum(m.n) <> 0),
dl AS (SELECT id, list({'name': name, 'n': n} ORDER BY name) AS maindeck FROM pc GROUP BY id)
SELECT dl.maindeck, count(*) AS decks, count(DISTINCT c.personId) AS players, count(DISTINCT c.archetypeId) AS archetypes
FROM dl JOIN c USING (id) GROUP BY dl.maindeck HAVING count(*) >= 2
