WITH usable AS (
    SELECT *,
           split_part(file_name, '_', 1) AS feed,
           string_split(regexp_replace(lower(header_line), '[^a-z0-9_,]', '', 'g'), ',') AS names
    FROM downloads
    WHERE http_status = 200
      AND contains(header_line, ',')
      AND regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), feeds AS (
    SELECT replace(table_name, '_csv', '') AS feed,
           list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE table_name IN ('yellow_csv', 'green_csv', 'fhv_csv')
      AND column_name NOT IN ('record_id', 'file_name')
    GROUP BY table_name
), compared AS (
    SELECT *, [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
    FROM usable JOIN feeds USING (feed)
)
SELECT download_id,
       list_sort([name FOR name IN expected IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)])) AS added_columns,
       places <> list_sort(places) AS reordered,
       (SELECT count(*) FROM download_lines l WHERE l.download_id = compared.download_id) AS n_lines
FROM compared
