WITH records AS (
    SELECT file_name[-11:-5] AS period,
           CASE WHEN trim(dispatching_base_num, ' ') NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
                THEN translate(trim(dispatching_base_num, ' '),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           END AS base_num,
           coalesce(trim(pulocationid, ' '), '') IN ('', 'NA', 'N/A', 'NULL', 'NaN') AS lacks_zone
    FROM fhv_csv
    WHERE regexp_full_match(file_name, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), expected AS (
    SELECT base_num, unnest((SELECT list(DISTINCT period) FROM records)) AS period
    FROM (SELECT DISTINCT base_num FROM records WHERE base_num IS NOT NULL)
)
SELECT base_num, period, count(lacks_zone) AS n_trips, count(*) FILTER (lacks_zone) AS n_without_zone
FROM expected LEFT JOIN records USING (base_num, period)
GROUP BY base_num, period
