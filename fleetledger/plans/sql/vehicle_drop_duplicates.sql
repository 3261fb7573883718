WITH vehicles AS (FROM vehicle_master), cleaned_runs AS (FROM feed_runs)
SELECT run_id, vin, country, unit, license, status_code FROM {{marked_duplicates}} WHERE NOT dropped
