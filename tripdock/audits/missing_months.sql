WITH attempts AS (
    SELECT *, split_part(file_name, '_', 1) AS feed, file_name[-11:-5] AS period
    FROM downloads
    WHERE regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), spans AS (
    SELECT feed,
           CAST(min(period) || '-01' AS DATE) AS first_month,
           CAST((SELECT max(period) FROM attempts) || '-01' AS DATE) AS last_month
    FROM attempts
    GROUP BY feed
), months AS (
    SELECT feed, strftime(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)), '%Y-%m') AS period
    FROM spans
), outcomes AS (
    SELECT feed,
           period,
           count(download_id) AS n_attempts,
           last(download_id ORDER BY fetched_at, download_id)
               FILTER (http_status = 200 AND contains(header_line, ',')) AS current_id
    FROM months LEFT JOIN attempts USING (feed, period)
    GROUP BY feed, period
), sized AS (
    SELECT *, (SELECT count(*) FROM download_lines WHERE download_id = current_id AND line_text <> '') AS n_lines
    FROM outcomes
)
SELECT feed, period, n_attempts, n_lines,
       CASE WHEN n_attempts = 0 THEN 'never_fetched'
            WHEN current_id IS NULL THEN 'failed'
            WHEN n_lines = 0 THEN 'empty'
            ELSE 'delivered'
       END AS verdict
FROM sized
