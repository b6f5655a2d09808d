SELECT * EXCLUDE (object_key)
FROM yellow_lake
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-10-30 18:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2020-11-03 00:00:00'
