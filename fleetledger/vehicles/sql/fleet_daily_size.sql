WITH moves AS (
    SELECT vin, country, received_at::DATE AS moved_on, status_code = 'I' AS present,
        row_number() OVER (ORDER BY received_at, run_id, record_id) AS turn
    FROM {{feed_records}}
    WHERE in_movement_file AND status_code IN ('I', 'D') AND vin IS NOT NULL AND country IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(moved_on) - 1, max(moved_on), INTERVAL 1 DAY))::DATE AS fleet_day FROM moves
), events AS (
    SELECT * FROM moves
    UNION ALL
    SELECT vin, country, (SELECT min(fleet_day) FROM days), true, 0 FROM vehicle_master
    WHERE vin IS NOT NULL AND country IS NOT NULL
        AND status_code IS DISTINCT FROM 'D' AND record_status IS DISTINCT FROM 'X'
), evenings AS (
    SELECT vin, country, fleet_day,
        coalesce(arg_max(present, turn) FILTER (moved_on <= fleet_day), false) AS tonight,
        coalesce(arg_max(present, turn) FILTER (moved_on < fleet_day), false) AS last_night
    FROM events, days GROUP BY ALL
)
SELECT country, fleet_day, count(*) FILTER (tonight) AS fleet_size,
    count(*) FILTER (tonight AND NOT last_night) AS entered, count(*) FILTER (last_night AND NOT tonight) AS exited
FROM evenings
WHERE fleet_day >= (SELECT min(moved_on) FROM moves)
GROUP BY ALL
