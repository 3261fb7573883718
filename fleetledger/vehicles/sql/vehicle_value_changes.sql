SELECT record_id, run_id AS batch_id, concat(vin, '-', license) AS vs_value, country, status_code AS action,
    'N' AS status, invoked_by AS created_by
FROM {{feed_records}}
WHERE in_movement_file
