SELECT vendorid,
       payment_type,
       count(*) AS n_rows,
       count(tpep_pickup_datetime) AS n_with_pickup,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       sum(total_amount) AS total_amount
FROM yellow_lake
GROUP BY vendorid, payment_type
