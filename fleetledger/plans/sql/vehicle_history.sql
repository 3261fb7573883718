WITH kept AS (
    SELECT * FROM {{feed_records}} WHERE listed AND vin IS NOT NULL AND country IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY vin, country, run_id)
), starts AS (
    SELECT vin, country, license, area_num, status_code, received_at, row_number() OVER w AS turn,
        count(*) OVER (PARTITION BY vin, country) AS turns
    FROM kept
    WINDOW w AS (PARTITION BY vin, country ORDER BY received_at, run_id)
    QUALIFY turn = 1 OR license IS DISTINCT FROM lag(license) OVER w OR area_num IS DISTINCT FROM lag(area_num) OVER w
        OR status_code IS DISTINCT FROM lag(status_code) OVER w
)
SELECT vin, country, row_number() OVER v AS version_no, license, area_num, status_code, received_at AS valid_from,
    lead(received_at) OVER v AS valid_to, coalesce(lead(turn) OVER v, turns + 1) - turn AS runs
FROM starts
WINDOW v AS (PARTITION BY vin, country ORDER BY turn)
