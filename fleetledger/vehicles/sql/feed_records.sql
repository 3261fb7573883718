-- Every raw record cut into its fields, beside its run's columns.
WITH cut AS (
    SELECT record_id, run_id, vehicle_record,
        nullif(trim(vehicle_record[1:2], ' '), '') AS country,
        nullif(trim(vehicle_record[3:12], ' '), '') AS unit,
        nullif(trim(vehicle_record[13:22], ' '), '') AS license,
        nullif(trim(vehicle_record[23:40], ' '), '') AS vin,
        nullif(trim(vehicle_record[41:42], ' '), '') AS model_yr,
        nullif(trim(vehicle_record[43:47], ' '), '') AS veh_desc,
        nullif(trim(vehicle_record[48:67], ' '), '') AS model,
        nullif(trim(vehicle_record[68:74], ' '), '') AS mileage,
        CASE WHEN vehicle_record[75:75] IN ('C', 'V') THEN vehicle_record[75:75] END AS cv_indicator,
        nullif(trim(vehicle_record[76:80], ' '), '') AS area_num,
        nullif(trim(vehicle_record[81:81], ' '), '') AS type_code,
        nullif(trim(vehicle_record[82:91], ' '), '') AS safety_recall,
        nullif(nullif(trim(vehicle_record[92:99], ' '), ''), '00000000') AS delivery_text,
        nullif(trim(vehicle_record[100:103], ' '), '') AS mdl_code,
        nullif(trim(vehicle_record[104:106], ' '), '') AS rte_cls,
        nullif(trim(vehicle_record[107:112], ' '), '') AS engine_size,
        nullif(trim(vehicle_record[113:113], ' '), '') AS status_code,
        nullif(nullif(trim(vehicle_record[115:122], ' '), ''), '00000000') AS service_text
    FROM vehicle_feed
), dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(delivery_text, '[0-9]{8}') AND delivery_text >= '0001'
             THEN try_strptime(delivery_text, '%Y%m%d')::DATE END AS delivery_date,
        CASE WHEN regexp_full_match(service_text, '[0-9]{8}') AND service_text >= '0001'
             THEN try_strptime(service_text, '%Y%m%d')::DATE END AS service_date
    FROM cut
)
SELECT *,
    CASE WHEN delivery_text IS NOT NULL AND delivery_date IS NULL THEN 'delivery_date'
         WHEN service_text IS NOT NULL AND service_date IS NULL THEN 'service_date' END AS bad_field,
    received_at IS NOT NULL AS listed,
    coalesce(file_name[18:19] = '01', false) AS in_movement_file
FROM dated LEFT JOIN feed_runs USING (run_id)
