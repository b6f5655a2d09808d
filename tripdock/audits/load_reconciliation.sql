WITH loaded AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (record_id)), '') FROM yellow_csv
), reissued AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (record_id)), '') FROM yellow_reissue_csv
), served AS (
    FROM reissued
    UNION ALL
    FROM loaded WHERE file_name NOT IN (SELECT file_name FROM reissued)
), tagged AS (
    SELECT file_name, 'loaded' AS side FROM loaded
    UNION ALL
    SELECT file_name, 'source' FROM served
    UNION ALL
    SELECT file_name, 'missing' FROM (FROM served EXCEPT ALL FROM loaded)
    UNION ALL
    SELECT file_name, 'extra' FROM (FROM loaded EXCEPT ALL FROM served)
)
SELECT file_name,
       count(*) FILTER (side = 'loaded') AS n_loaded,
       count(*) FILTER (side = 'source') AS n_source,
       count(*) FILTER (side = 'missing') AS n_missing,
       count(*) FILTER (side = 'extra') AS n_extra,
       n_missing = 0 AND n_extra = 0 AS in_sync
FROM tagged
GROUP BY file_name
