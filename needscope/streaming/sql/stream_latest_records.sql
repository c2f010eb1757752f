SELECT record_id, change_id, updated_at, municipality_code, subtier,
       count(DISTINCT change_id) OVER history AS versions, min(received_at) OVER history AS first_received_at
FROM registry_extract
WHERE record_id IS NOT NULL
WINDOW history AS (PARTITION BY record_id)
QUALIFY row_number() OVER (history ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
