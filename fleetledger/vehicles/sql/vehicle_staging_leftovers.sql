SELECT record_id, run_id,
    CASE WHEN run_id IS NULL THEN 'no_run' WHEN NOT listed THEN 'unlisted_run'
         WHEN bad_field IS NOT NULL THEN 'bad_date' ELSE 'failed_run' END AS reason,
    vehicle_record
FROM {{feed_records}}
QUALIFY NOT listed OR count(bad_field) OVER (PARTITION BY run_id) > 0
