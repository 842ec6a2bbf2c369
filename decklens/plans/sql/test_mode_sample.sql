WITH c AS ({canonical})
SELECT * FROM c ORDER BY id LIMIT 10
