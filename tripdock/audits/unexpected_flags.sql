SELECT *
FROM yellow_lake
WHERE store_and_fwd_flag <> 'N' AND store_and_fwd_flag <> 'Y'
