WITH c AS (SELECT id, archetypeId, maindeck FROM ({canonical}) WHERE archetypeId <> -1),
l AS (SELECT id, archetypeId, unnest(maindeck) AS m FROM c),
s AS (SELECT DISTINCT id, archetypeId, m.name AS card FROM l WHERE m.n > 0 AND m.name IS NOT NULL),
n AS (SELECT id, archetypeId, count(*) AS cards FROM s GROUP BY ALL),
a AS (SELECT archetypeId AS a, count(*) AS decks FROM c GROUP BY ALL),
h AS (SELECT archetypeId AS a, card, count(*) AS holders FROM s GROUP BY ALL),
f AS (
  SELECT n.id, n.archetypeId, a.a,
    CASE WHEN a.a = n.archetypeId THEN (sum(holders) - cards) / nullif((a.decks - 1) * cards, 0)
         ELSE sum(holders) / (a.decks * cards) END AS fit
  FROM n JOIN s USING (id) JOIN h USING (card) JOIN a ON a.a = h.a
  GROUP BY n.id, n.archetypeId, a.a, a.decks, cards
)
SELECT id, archetypeId,
  max(fit) FILTER (a = archetypeId) AS ownFit,
  (max({'fit': fit, 'a': a}) FILTER (a <> archetypeId)).a AS otherArchetypeId,
  coalesce(max(fit) FILTER (a <> archetypeId), 0) AS otherFit
FROM f GROUP BY id, archetypeId
