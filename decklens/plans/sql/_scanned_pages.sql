SELECT page_id, fetched_at, page, total, unnest(objects, recursive := false) AS o FROM (
  SELECT page_id, fetched_at,
    CAST(j->>'page' AS INTEGER) AS page, CAST(j->>'total' AS BIGINT) AS total,
    json_transform(j->'objects', '[{"id":"BIGINT","name":"VARCHAR","person":"VARCHAR","personId":"BIGINT","seasonId":"BIGINT","competitionId":"BIGINT","sourceName":"VARCHAR","archetypeId":"BIGINT","archetypeName":"VARCHAR","createdDate":"BIGINT","updatedDate":"BIGINT","wins":"INTEGER","losses":"INTEGER","draws":"INTEGER","finish":"INTEGER","retired":"INTEGER","omw":"VARCHAR","url":"VARCHAR","colors":["VARCHAR"],"maindeck":[{"n":"INTEGER","name":"VARCHAR"}],"sideboard":[{"n":"INTEGER","name":"VARCHAR"}]}]') AS objects
  FROM (SELECT page_id, fetched_at, try(json(body)) AS j FROM deck_pages)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, 'objects') = 'ARRAY'
)
