WITH accepted AS {{loaded_records}},
placed AS (
    SELECT 'master' AS place, * FROM {{merged_master}}
    UNION ALL BY NAME
    SELECT if(bad_field IS NULL, 'staging', 'quarantine') AS place, r.*, o.org_id, invoked_by AS created_by
    FROM {{feed_records}} r JOIN {{vehicle_org_lookup}} o USING (record_id) ANTI JOIN accepted USING (record_id)
    WHERE listed
)
SELECT place, run_id, country, unit, license, vin, model, mileage, cv_indicator, status_code, delivery_date,
    service_date, org_id, file_name, object_number, created_by
FROM placed
