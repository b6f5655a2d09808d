WITH usable AS (
    SELECT *,
           split_part(file_name, '_', 1) AS feed,
           string_split(regexp_replace(lower(header_line), '[^a-z0-9_,]', '', 'g'), ',') AS names
    FROM downloads
    WHERE http_status = 200
      AND contains(header_line, ',')
      AND regexp_full_match(file_name, '(yellow|green|fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]csv')
), split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"\r\n]|"")*"|[^",\r\n]*))+')
                THEN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           END AS fields
    FROM download_lines
), fields AS (
    SELECT download_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM split_lines JOIN usable USING (download_id)
    WHERE len(fields) = len(names)
), cells AS (
    SELECT download_id, column_no, trim(if(field LIKE '"%', field[2:-2], field), ' ') AS cell
    FROM fields
), header_columns AS (
    SELECT download_id, feed, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM usable
), kinds AS (
    SELECT *,
           CASE WHEN cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL
                WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN 'bigint'
                WHEN regexp_full_match(cell, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?') THEN 'double'
                WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
                WHEN TRY_CAST(cell AS TIMESTAMP) IS NULL THEN 'string'
                WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
                WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
                THEN 'timestamp_ntz'
                ELSE 'string'
           END AS kind
    FROM cells
)
SELECT download_id, column_no, column_name,
       count(kind) AS n_values,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
       END AS data_type
FROM header_columns LEFT JOIN kinds USING (download_id, column_no)
GROUP BY download_id, column_no, column_name
