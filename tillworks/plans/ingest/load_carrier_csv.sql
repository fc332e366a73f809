WITH lines AS (
    SELECT line_id,
           regexp_full_match(raw_line, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){5}')
               AS well_formed,
           [
               nullif(trim(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), ' '), '')
               FOR piece IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS field
    FROM carrier_feed
    WHERE ends_with(file_name, '.csv')
      AND raw_line NOT IN ('', 'tracking_no,scanned_at,status,depot,weight_kg,note')
), checked AS (
    SELECT *,
           CASE
               WHEN NOT well_formed THEN 'malformed'
               WHEN field[1] IS NULL OR field[3] IS NULL THEN 'missing_field'
               WHEN (regexp_full_match(field[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND year(try_cast(field[2] AS TIMESTAMP)) >= 1) IS NOT TRUE THEN 'bad_time'
               WHEN NOT regexp_full_match(field[5], '\d{1,6}(\.\d{1,3})?') THEN 'bad_weight'
           END AS reject_reason
    FROM lines
)
SELECT line_id, field[1] AS tracking_no, field[2]::TIMESTAMP AS scanned_at,
       lower(field[3]) AS status,
       field[4] AS depot, field[5]::DECIMAL(9, 3) AS weight_kg, field[6] AS note, reject_reason
FROM (SELECT line_id, reject_reason, if(reject_reason IS NULL, field, NULL) AS field FROM checked)
