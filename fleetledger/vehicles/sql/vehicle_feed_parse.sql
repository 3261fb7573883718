SELECT record_id, run_id, country, unit, license, vin, model_yr, veh_desc, model, mileage, cv_indicator, area_num,
    type_code, safety_recall, delivery_date, mdl_code, rte_cls, engine_size, status_code, service_date,
    bad_field, file_name, object_number, invoked_by AS created_by
FROM {{feed_records}}
