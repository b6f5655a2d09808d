SELECT row_number() OVER (
           ORDER BY tpep_pickup_datetime, vendorid, tpep_dropoff_datetime, passenger_count,
                    trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
                    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                    improvement_surcharge, total_amount, congestion_surcharge
       ) AS row_no,
       * EXCLUDE (object_key)
FROM yellow_lake
QUALIFY row_no <= 10
