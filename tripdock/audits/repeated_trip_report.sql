SELECT * EXCLUDE (object_key), count(*) AS n_copies, count(DISTINCT object_key) AS n_objects
FROM yellow_lake
GROUP BY ALL
HAVING n_copies > 1
