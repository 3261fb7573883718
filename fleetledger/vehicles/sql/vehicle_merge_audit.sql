WITH records AS (
    SELECT run_id, vin, country, dense_rank() OVER (ORDER BY received_at, run_id) AS turn
    FROM {{feed_records}} WHERE listed
), all_rows AS (
    SELECT vin, country, turn FROM records
    UNION ALL
    SELECT vin, country, 0 FROM vehicle_master WHERE record_status IS DISTINCT FROM 'X'
), lives AS (
    SELECT *, (SELECT min(r.turn) FROM records r WHERE r.vin = a.vin AND r.country = a.country AND r.turn > a.turn) AS gone
    FROM all_rows a
), runs AS (
    SELECT run_id, turn, count(*) AS rows_added, count(*) FILTER (vin IS NULL OR country IS NULL) AS keyless_rows,
        count(DISTINCT (vin, country)) FILTER (vin IS NOT NULL AND country IS NOT NULL) AS vehicles
    FROM records GROUP BY ALL
), effects AS (
    SELECT *,
        (SELECT count(DISTINCT (vin, country)) FROM lives WHERE gone = runs.turn) AS replaced_keys,
        (SELECT count(*) FROM lives WHERE gone = runs.turn) AS rows_deleted,
        (SELECT count(*) FROM lives WHERE lives.turn <= runs.turn AND (gone IS NULL OR gone > runs.turn)) AS master_rows
    FROM runs
)
SELECT run_id, rows_added, keyless_rows, replaced_keys, vehicles - replaced_keys AS new_keys, rows_deleted, master_rows
FROM effects
