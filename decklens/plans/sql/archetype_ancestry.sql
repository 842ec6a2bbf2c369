WITH RECURSIVE walk(name, ancestorName, depth) AS (
  SELECT name, ancestor, 1 FROM archetype_tree WHERE ancestor IS NOT NULL
  UNION
  SELECT w.name, t.ancestor, w.depth + 1
  FROM walk w JOIN archetype_tree t ON t.name = w.ancestorName
  WHERE t.ancestor IS NOT NULL AND w.depth < (SELECT count(*) FROM archetype_tree)
)
SELECT name, ancestorName, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
