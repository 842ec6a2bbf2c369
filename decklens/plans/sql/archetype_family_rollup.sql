WITH RECURSIVE walk(name, ancestorName, depth) AS (
  SELECT name, ancestor, 1 FROM archetype_tree WHERE ancestor IS NOT NULL
  UNION
  SELECT w.name, t.ancestor, w.depth + 1
  FROM walk w JOIN archetype_tree t ON t.name = w.ancestorName
  WHERE t.ancestor IS NOT NULL AND w.depth < (SELECT count(*) FROM archetype_tree)
),
roots AS (SELECT name FROM archetype_tree WHERE ancestor IS NULL),
fam AS (
  SELECT DISTINCT w.name, w.ancestorName AS family FROM walk w JOIN roots r ON r.name = w.ancestorName
  UNION SELECT name, name FROM roots
),
c AS ({canonical})
SELECT seasonId, coalesce(f.family, 'unresolved') AS family, count(*) AS decks, count(DISTINCT personId) AS players,
  CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(matches) AS BIGINT) AS matches,
  CASE WHEN sum(matches) = 0 THEN NULL ELSE sum(wins) / sum(matches) END AS winRate
FROM c LEFT JOIN fam f ON f.name = c.archetypeName GROUP BY ALL
