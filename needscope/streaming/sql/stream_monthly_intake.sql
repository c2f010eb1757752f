SELECT date_trunc('month', updated_at)::DATE AS month_start, count(*) AS changes,
       count(*) - count(record_id) AS unidentified,
       count(*) FILTER (received_at > updated_at + INTERVAL 720 HOURS) AS late,
       floor(max(epoch_us(received_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT change_id, record_id, updated_at, received_at FROM registry_extract)
GROUP BY month_start
