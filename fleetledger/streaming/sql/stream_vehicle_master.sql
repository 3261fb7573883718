WITH accepted AS (FROM {{feed_records}} WHERE listed AND bad_field IS NULL)
SELECT run_id, vin, country, unit, license, mileage, status_code, delivery_date, org_id FROM {{master_after_records}}
