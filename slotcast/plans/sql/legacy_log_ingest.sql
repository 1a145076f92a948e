-- Lines of hand-kept logs under one schema. A Latin-1 byte is its own code point.
WITH texts AS (
    SELECT file_path, regexp_split_to_array(
        coalesce(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(body), '..')], ''), ''),
        '\r?\n') AS lines
    FROM legacy_logs
), lines AS (
    SELECT *, [
        nullif(trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ' '), '')
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM (SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts)
), first_lines AS (
    FROM lines WHERE NOT contains(line, ',,,,,') QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
), headers AS (
    SELECT file_path, line_no AS header_no, [names[lower(cell)] FOR cell IN cells] AS fields
    FROM first_lines, (SELECT map(list(term), list(meaning)) AS names FROM lookups WHERE kind = 'log_header')
    WHERE contains(line, 'Playout ID')
)
SELECT file_path, line_no, 'ok' AS status,
    cells[list_position(fields, 'playout_id')] AS playout_id, cells[list_position(fields, 'break_id')] AS break_id,
    cells[list_position(fields, 'start_time')] AS start_time, cells[list_position(fields, 'duration')] AS duration,
    cells[list_position(fields, 'creative')] AS creative
FROM lines JOIN headers USING (file_path)
WHERE line_no > header_no AND regexp_matches(line, '[^, ]')
UNION ALL BY NAME
SELECT file_path, 0 AS line_no, 'rejected' AS status FROM legacy_logs ANTI JOIN headers USING (file_path)
