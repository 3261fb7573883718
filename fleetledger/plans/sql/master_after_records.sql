-- The merged master without its audit columns.
SELECT run_id, country, unit, license, vin, model_yr, veh_desc, model, mileage, cv_indicator, area_num, type_code,
    safety_recall, delivery_date, mdl_code, rte_cls, engine_size, status_code, service_date,
    file_name, org_id, data_retention_flag
FROM {{merged_master}}
