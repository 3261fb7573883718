WITH loaded AS {{loaded_records}},
surviving AS (
    SELECT record_id FROM loaded
    QUALIFY vin IS NULL OR country IS NULL OR rank() OVER (PARTITION BY vin, country ORDER BY received_at DESC, run_id DESC) = 1
)
SELECT run_id, if(count(bad_field) = 0, 'loaded', 'failed') AS outcome, count(s.record_id) AS master_rows,
    if(count(bad_field) = 0, count(*) FILTER (in_movement_file), 0) AS value_rows,
    if(count(bad_field) = 0, 0, count(*)) AS staged_rows
FROM {{feed_records}} r LEFT JOIN surviving s ON s.record_id = r.record_id
WHERE listed
GROUP BY run_id
