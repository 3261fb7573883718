WITH readings AS (
    SELECT record_id, run_id, received_at, vin, try_cast(mileage AS BIGINT) AS mileage
    FROM {{feed_records}}
    WHERE listed AND vin IS NOT NULL AND regexp_full_match(mileage, '[0-9]+')
)
SELECT record_id, vin, mileage, lag(record_id) OVER w AS previous_record_id, lag(mileage) OVER w AS previous_mileage,
    (received_at::DATE - lag(received_at::DATE) OVER w)::INTEGER AS days_between
FROM readings
WINDOW w AS (PARTITION BY vin ORDER BY received_at, run_id, record_id)
QUALIFY mileage < previous_mileage
