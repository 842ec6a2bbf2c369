WITH c AS ({canonical}),
p AS (
  SELECT seasonId, personId, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(matches) AS BIGINT) AS matches,
    sum(wins) / sum(matches) AS winRate
  FROM c WHERE matches > 2 GROUP BY ALL HAVING sum(matches) >= 20
),
r AS (SELECT *, row_number() OVER (PARTITION BY seasonId ORDER BY winRate DESC, wins DESC, personId ASC) AS rk FROM p)
SELECT seasonId, CAST(rk AS INTEGER) AS rank, personId, wins, matches, winRate FROM r WHERE rk <= 20
