WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS pieces
    FROM upload_files
), lines AS (
    SELECT file_id, line_no, line,
           first(line) OVER in_order = 'record_id,municipality,tier,sex,age,survey_year,'
               || 'i1,i2,i3,i4,i5,i6,i7,i8,i9,i10,i11,i12,i13,i14,i15' AS has_header,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r]*),', 1) AS raw
    FROM (SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no FROM split)
    WHERE line <> ''
    WINDOW in_order AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER in_order > 1
), unquoted AS (
    SELECT *, [nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields FROM lines
), parsed AS (
    SELECT *, IF(fields[1] SIMILAR TO '-?[0-9]+', TRY_CAST(fields[1] AS BIGINT), NULL) AS record_id,
           [IF(f SIMILAR TO '-?[0-9]+', TRY_CAST(f AS INT), NULL) FOR f IN fields[5:]] AS numbers,
           len(raw) = 21 AND array_to_string(raw, ',') = line
               AND list_count([record_id] || numbers) = list_count([fields[1]] || fields[5:]) AS well_formed
    FROM unquoted
), faulted AS (
    SELECT *, CASE WHEN NOT has_header THEN 'bad_header'
                   WHEN NOT well_formed THEN 'malformed'
                   WHEN record_id IS NULL OR list_count(numbers[3:]) < 15 THEN 'incomplete'
                   WHEN NOT numbers[3:] <@ [0, 1] OR numbers[1] NOT BETWEEN 0 AND 120 THEN 'out_of_range'
                   WHEN (fields[2] IN (SELECT municipality FROM dim_municipality)) IS NOT TRUE
                       THEN 'unknown_place' END AS fault
    FROM parsed
), judged AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id, record_id, fault ORDER BY line_no) AS sighting,
           coalesce(fault, IF(sighting = 1, 'accepted', 'duplicate')) AS verdict
    FROM faulted
)
SELECT file_id, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range,
       count(*) FILTER (verdict = 'unknown_place') AS unknown_place,
       count(*) FILTER (verdict = 'duplicate') AS duplicate,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM upload_files LEFT JOIN judged USING (file_id)
GROUP BY file_id
